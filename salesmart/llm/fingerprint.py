r"""Document fingerprints by winnowing.

Every run of ``GRAM`` words is hashed, and of every ``WINDOW`` neighbouring hashes the least
is kept (the rightmost of equal ones) with its position. Two texts that share a run of
``GRAM + WINDOW - 1`` words therefore always share a fingerprint, wherever the run stands.
All of it is built-in column functions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from salesmart.llm.tables import keep, read_documents

GRAM = 4
WINDOW = 4
SEPARATORS = r"\s+"
#: A mark holds the hash above this many bits of position, so that the least mark of a window
#: has the least hash and, among equal ones, the last position.
POSITION_BITS = 25
LAST = 2**POSITION_BITS - 1


def marks(text: Column, gram: int = GRAM, window: int = WINDOW) -> Column:
    """Winnowed marks of a text in order, each a hash and a position (see ``POSITION_BITS``).

    A text with fewer words than a run or window still has one mark; NULL, empty and blank
    texts have none.
    """
    words = F.array_remove(F.split(F.coalesce(text, F.lit("")), SEPARATORS), "")

    def hashed(words: Column) -> Column:
        count = F.greatest(F.size(words) - gram, F.lit(0))
        return F.transform(F.sequence(F.lit(0), count), lambda i: F.shiftleft(
            F.shiftrightunsigned(F.xxhash64(*[F.get(words, i + n) for n in range(gram)]), POSITION_BITS + 1), POSITION_BITS
        ).bitwiseOR((LAST - i % (LAST + 1)).cast("long")))

    def least(hashes: Column) -> Column:
        count = F.greatest(F.size(hashes) - window, F.lit(0))
        return F.array_distinct(F.transform(F.sequence(F.lit(0), count), lambda i: F.least(*[F.get(hashes, i + n) for n in range(window)])))

    # A one-element array binds a value once, where a plain expression would be repeated.
    none = F.array().cast("array<long>")
    found = F.transform(F.array(words), lambda w: F.when(F.size(w) > 0, hashed(w)).otherwise(none))
    return F.element_at(F.transform(found, lambda h: F.when(F.size(h) > 0, least(h)).otherwise(none)), 1)


def hashes(marks: Column) -> Column:
    """The distinct hashes of marks, without their positions, in 32 bits."""
    return F.array_distinct(F.transform(marks, lambda m: F.shiftright(m, POSITION_BITS).bitwiseAND(F.lit(2**31 - 1)).cast("int")))


def positions(marks: Column) -> Column:
    """Word positions (from 0) of marks."""
    return F.transform(marks, lambda m: (LAST - m.bitwiseAND(F.lit(LAST))).cast("int"))


def likeness(left: Column, right: Column) -> Column:
    """Jaccard similarity of two lists of distinct hashes; two empty lists are alike."""
    union = F.size(F.array_union(left, right))
    return F.when(union == 0, 1.0).otherwise((F.size(left) + F.size(right) - union) / union)


def successors(ids: DataFrame) -> DataFrame:
    """For each distinct ``doc_id`` the next lower one, and for the lowest the highest: ``next_id``.

    Ids are sorted in ranges; only one id of each range is compared across ranges.
    """
    ranges = keep(
        ids.where("doc_id is not null").distinct().repartitionByRange("doc_id").select("doc_id", F.spark_partition_id().alias("range")), "ranges"
    )
    top = ranges.groupBy("range").agg(F.max("doc_id").alias("top"))
    below = top.select(
        "range", F.expr("coalesce(lag(top) over (order by range), max(top) over ())").alias("below")
    )
    return ranges.join(F.broadcast(below), "range").select(
        "doc_id", F.expr("coalesce(lag(doc_id) over (partition by range order by doc_id), below)").alias("next_id")
    )


def edited_fingerprints(documents: DataFrame) -> DataFrame:
    """Compare each document with an edited version of itself and with its neighbour.

    The edited text has its last third replaced by the start of the next document in
    descending id order. Gives the fingerprints of both, and how alike the fingerprint stays.

    Every row gives one row. Where rows share an id, each is edited on its own, and the one whose
    text has the least hash is the next document for others. Rows without an id have no next
    document: their edited text just ends early, and ``near_next`` is NULL. NULL text is read as
    empty.
    """
    documents = documents.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    order = keep(successors(documents.select("doc_id")), "order")
    named = documents.where("doc_id is not null")
    rows = named.select("doc_id", F.floor(F.char_length("text") / 3).cast("int").alias("n"), F.xxhash64("text").alias("which"))
    ids = keep(rows.groupBy("doc_id").agg(F.max("n").alias("n"), F.min("which").alias("which"), F.count("*").alias("rows")), "ids")
    wanted = order.join(ids.select("doc_id", "n"), "doc_id").select(F.col("next_id").alias("doc_id"), F.col("doc_id").alias("taker"), "n")
    wanted = wanted.join(ids.select("doc_id", "which"), "doc_id")
    # The next document hands over what the edit needs and its own fingerprint in one shuffle.
    # An equality of hashes would be a join key, and the texts would be shuffled once more.
    given = named.join(wanted, "doc_id").where(F.xxhash64("text").bitwiseXOR(F.col("which")) == 0).select(
        F.col("taker").alias("doc_id"), F.substring("text", F.lit(1), F.col("n")).alias("tail"), hashes(marks(F.col("text"))).alias("next")
    )
    if not ids.where("rows > 1").isEmpty():  # copies of a row have the same hash
        given = given.dropDuplicates(["doc_id"])
    cut = F.floor(F.char_length("text") / 3).cast("int")
    tail = F.coalesce(F.substring("tail", F.lit(1), cut), F.lit(""))
    unnamed = documents.where("doc_id is null")
    texts = named.join(given, "doc_id").unionByName(unnamed, allowMissingColumns=True).select(
        "doc_id", "text", F.concat(F.substring("text", F.lit(1), F.char_length("text") - cut), tail).alias("edited"), "next"
    )
    marked = texts.select("doc_id", F.char_length("text").cast("long").alias("n_chars"), F.sha2("edited", 256).alias("edited_sha256"), marks(F.col("text")).alias("own"), marks(F.col("edited")).alias("other"), "next")
    hashed = marked.select("*", hashes(F.col("own")).alias("own_hashes"))
    return hashed.select(
        "doc_id", "n_chars", "edited_sha256",
        F.array_join(F.col("own").cast("array<string>"), " ").alias("fingerprint"), F.array_join(F.col("other").cast("array<string>"), " ").alias("edited_fingerprint"),
        likeness(F.col("own_hashes"), hashes(F.col("other"))).alias("near_edited"), likeness(F.col("own_hashes"), F.col("next")).alias("near_next"),
    )


def document_fingerprints(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprint every document and show how well the fingerprint survives an edit."""
    return edited_fingerprints(read_documents(spark, folder))
