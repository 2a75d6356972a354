r"""Find benchmark passages in a training corpus with a distributed positional index.

A window is ``WINDOW`` consecutive words of a benchmark item (a shorter item is one window).
For every window the term that is rarest in the corpus is its anchor: the corpus postings of
the anchors, each with the words around it, are stored, and the lists of a window's other
terms are intersected there: at their offsets from the anchor for exact occurrences, and
anywhere within reach for proximity matches, which also find reordered or extended passages.
The result is every match of every window. Only built-in column functions run on the corpus.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from salesmart.llm.tables import keep, read_documents, read_table, small

WINDOW = 10
#: How many words from the anchor the other words of a proximity match may stand.
REACH = 2 * WINDOW
#: Share of a text that items shorter than a window must make up before the text is dropped for them.
SHARE = 0.5
#: Everything of ASCII that is neither a digit nor a lower-case letter separates words.
SEPARATORS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def words(text: Column) -> Column:
    """Words of a text with A to Z in lower case; other letters stay as they are."""
    text = F.coalesce(text, F.lit(""))
    ascii_only = F.octet_length(text) == F.char_length(text)
    folded = F.when(ascii_only, F.lower(text)).otherwise(F.translate(text, UPPER, LOWER))
    return F.array_remove(F.split(folded, SEPARATORS), "")


def _digest(text: Column) -> Column:
    return F.unhex(F.md5(F.coalesce(text, F.lit(""))))


def _around(words: Column, position: Column, reach: int) -> tuple[Column, Column]:
    """Up to ``reach`` words before ``position`` (counted from 0), nearest first, and after it."""
    first = F.greatest(position - reach, F.lit(0))
    return F.reverse(F.slice(words, first + 1, position - first)), F.slice(words, position + 2, F.lit(reach))


def _common(left: Column, right: Column) -> Column:
    """Number of equal words at the start of two word lists."""
    differs = F.array_position(F.zip_with(left, right, lambda a, b: a.eqNullSafe(b)), False)
    return F.when(differs == 0, F.size(left)).otherwise(differs - 1).cast("int")


def anchors(documents: DataFrame, items: DataFrame, window: int = WINDOW) -> DataFrame:
    """Every item window that can occur, with its rarest term: ``item_id``, ``item_words``, ``start``, ``term``,
    ``place`` of the term in the item, and ``partner``, the next rarest term (NULL if there is no other).
    """
    listed = keep(
        items.select("item_id", words(F.col("text")).alias("item_words")).distinct().where(F.size("item_words") > 0), "items"
    )
    placed = listed.select("item_id", "item_words", F.posexplode("item_words").alias("place", "term"))
    terms = placed.select("term").distinct()
    frequency = (
        documents.select(F.explode(words(F.col("text"))).alias("term")).join(small(terms), "term", "left_semi").groupBy("term").agg(F.count("*").alias("uses"))
    )
    last = F.greatest(F.size("item_words") - window, F.lit(0))
    return (
        placed.join(frequency, "term", "left").withColumn("uses", F.coalesce("uses", F.lit(0)))
        .withColumn("start", F.explode(F.sequence(F.least(F.greatest(F.col("place") - window + 1, F.lit(0)), last), F.least(F.col("place"), last))))
        .groupBy("item_id", "item_words", "start").agg(
            F.min(F.struct("uses", "term", "place")).alias("rarest"), F.get(F.array_sort(F.collect_set(F.struct("uses", "term"))), F.lit(1))["term"].alias("partner")
        )
        .where("rarest.uses > 0")
        .select("item_id", "item_words", "start", "rarest.term", "rarest.place", "partner")
    )


def postings(documents: DataFrame, terms: DataFrame, reach: int) -> DataFrame:
    """Positional index of ``terms``: ``term``, ``tid`` (digest of the text), ``position`` and the words
    around it, nearest first, with any other columns of ``terms``, which lists each term once.
    """
    before, after = _around(F.col("text_words"), F.col("position"), reach)
    return (
        documents.select(_digest(F.col("text")).alias("tid"), words(F.col("text")).alias("text_words"))
        .select("tid", "text_words", F.posexplode("text_words").alias("position", "term"))
        .join(small(terms), "term")  # else every word would be shuffled with its text
        .select("term", "tid", "position", before.alias("before"), after.alias("after"), *[c for c in terms.columns if c != "term"])
    )


def phrase_matches(documents: DataFrame, items: DataFrame, window: int = WINDOW, wanted: DataFrame | None = None) -> DataFrame:
    """Exact occurrences: ``tid``, ``item_id``, and the matched words ``first`` to ``last`` of the text.

    Together the rows of a text cover every word inside an occurrence of any window. NULL or
    empty texts and items match nothing; repeated rows change nothing. ``wanted`` are the
    ``anchors`` if they are already known.
    """
    wanted = wanted or keep(anchors(documents, items, window), "anchors")
    place = F.col("place")
    # A match has the item's word on at least one side of the anchor; other postings are not stored.
    beside = wanted.groupBy("term").agg(
        F.collect_set(F.get("item_words", place - 1)).alias("previous"), F.collect_set(F.get("item_words", place + 1)).alias("next"),
        F.max(F.size("item_words") == 1).alias("alone"),
    )
    agrees = F.col("alone") | F.array_contains("previous", F.get("before", F.lit(0))) | F.array_contains("next", F.get("after", F.lit(0)))
    index = keep(postings(documents, beside, window - 1).where(agrees).drop("previous", "next", "alone"), "postings")
    before, after = _around(F.col("item_words"), F.col("place"), window - 1)
    places = wanted.select("item_id", "term", F.size("item_words").alias("size"), before.alias("item_before"), after.alias("item_after")).distinct()
    return (
        index.join(places, "term")
        .withColumn("left", _common(F.col("before"), F.col("item_before"))).withColumn("right", _common(F.col("after"), F.col("item_after")))
        .where(F.col("left") + F.col("right") + 1 >= F.least(F.lit(window), F.col("size")))
        .select("tid", "item_id", (F.col("position") - F.col("left")).alias("first"), (F.col("position") + F.col("right")).alias("last"))
        .distinct()
    )


def proximity_matches(documents: DataFrame, items: DataFrame, reach: int = REACH, window: int = WINDOW, wanted: DataFrame | None = None) -> DataFrame:
    """Looser matches: all words of an item window occur within ``reach`` words of its anchor in the
    text, in any order. Returns ``tid``, ``item_id``, ``position`` of the anchor. Every exact
    occurrence is also a proximity match if ``reach`` is at least ``window - 1``. ``wanted`` are
    the ``anchors`` if they are already known.
    """
    wanted = wanted or keep(anchors(documents, items, window), "anchors")
    # A match has the window's next rarest word within reach; other postings are not stored.
    beside = wanted.groupBy("term").agg(F.collect_set("partner").alias("partners"), F.max(F.col("partner").isNull()).alias("alone"))
    near = F.concat("before", "after")
    index = keep(
        postings(documents, beside, reach).where(F.col("alone") | F.arrays_overlap("partners", near)).select("term", "tid", "position", F.array_distinct(near).alias("near")),
        "near-postings",
    )
    needed = F.array_remove(F.array_distinct(F.slice("item_words", F.col("start") + 1, F.lit(window))), F.col("term"))
    places = wanted.select("item_id", "term", "partner", needed.alias("needed")).distinct()
    holds = F.col("partner").isNull() | F.array_contains("near", F.col("partner"))
    return index.join(places, "term").where(holds & (F.size(F.array_except("needed", "near")) == 0)).select("tid", "item_id", "position").distinct()


def _covered(spans: Column) -> Column:
    """Number of words covered by sorted spans that may overlap."""
    start = F.struct(F.lit(0).cast("long").alias("total"), F.lit(-1).alias("last"))
    return F.aggregate(
        spans, start,
        lambda seen, s: F.struct(
            (seen["total"] + F.greatest(F.lit(0), s["last"] - F.greatest(seen["last"] + 1, s["first"]) + 1)).alias("total"),
            F.greatest(seen["last"], s["last"]).alias("last"),
        ),
        lambda seen: seen["total"],
    )


def contamination(documents: DataFrame, items: DataFrame, window: int = WINDOW) -> DataFrame:
    """Per row of ``documents`` (``doc_id``, ``text``): ``n_words``, ``n_hit`` (words inside an occurrence
    of an item window), ``items`` (sorted ids of those items, as text; a NULL id is left out) and
    ``near_items`` (the same for items with a proximity match).
    """
    wanted = keep(anchors(documents, items, window), "anchors")
    matches = phrase_matches(documents, items, window, wanted)
    hits = matches.groupBy("tid").agg(
        _covered(F.array_sort(F.collect_set(F.struct("first", "last")))).alias("n_hit"),
        F.array_sort(F.collect_set(F.col("item_id").cast("string"))).alias("items"),
    )
    near = proximity_matches(documents, items, window=window, wanted=wanted).groupBy("tid").agg(F.array_sort(F.collect_set(F.col("item_id").cast("string"))).alias("near_items"))
    counted = documents.select("doc_id", _digest(F.col("text")).alias("tid"), F.size(words(F.col("text"))).cast("long").alias("n_words"))
    none = F.array().cast("array<string>")
    return counted.join(near.join(hits, "tid", "left"), "tid", "left").select(
        "doc_id", "n_words", F.coalesce("n_hit", F.lit(0)).alias("n_hit"), F.coalesce("items", none).alias("items"), F.coalesce("near_items", none).alias("near_items")
    )


def without_benchmark(documents: DataFrame, items: DataFrame, window: int = WINDOW, share: float = SHARE) -> DataFrame:
    """``documents`` without the rows whose text holds a full window of ``items``; all columns stay.

    Items shorter than a window may be common words, so a row is only dropped for them if
    matches make up at least ``share`` of its words.
    """
    hit = phrase_matches(documents.select("text"), items, window).groupBy("tid").agg(
        F.max(F.col("last") - F.col("first") + 1 >= window).alias("full"), _covered(F.array_sort(F.collect_set(F.struct("first", "last")))).alias("n_hit")
    ).select(F.struct("tid", "full", "n_hit").alias("_hit"))
    text = documents["text"]
    mostly = F.col("_hit.full") | (F.col("_hit.n_hit") >= share * F.size(words(text)))
    return documents.join(hit, (_digest(text) == F.col("_hit.tid")) & mostly, "left_anti")


def benchmark_contamination(spark: SparkSession, folder: str) -> DataFrame:
    """Report which documents hold benchmark text, how much of it, and from which items."""
    found = contamination(read_documents(spark, folder), read_table(spark, folder, "benchmark"))
    return found.select(
        "doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
        F.sha2(F.concat_ws(",", "items"), 256).alias("items_sha256"), (F.col("n_hit") > 0).alias("contaminated"), "items",
        F.size("near_items").cast("long").alias("n_near_items"), "near_items",
    )
