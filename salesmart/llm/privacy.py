r"""Find and remove personal data, and the words that give it away.

E-mail addresses, IP addresses, card and phone numbers are found by pattern. Removing them
is not always enough: a name or place that is only ever used in texts with one address still
reveals it. Most values occur once, so the corpus is asked how much a term tells about each
value and also about its group (mail domain, network, card issuer, block of phone numbers)
and its kind, where the texts of many values count together:

    disclosure = log(P(class | term) / P(class)) / log(1 / P(class))
    P(class | term) = (texts with both + P(class)) / (texts with the term + 1)

which nears 1 when the term never occurs without the class and is 0 when the two are unrelated.
Terms above a threshold are generalised, those that give the class away fully are removed,
wherever they stand in a text with a value of that class.
Only built-in column functions run, on whole texts.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from salesmart.llm.tables import keep, read_documents, small

# Possessive quantifiers keep each search linear in the text. An address may start anywhere
# but inside a run of its own characters, except right after the match before it (\G).
EMAIL = r"(?:(?<![A-Za-z0-9._%+-])|\G)[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++"
IP = r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++"
IP_VALID = r"^0*(25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[1-9]?[0-9])(\.0*(25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[1-9]?[0-9])){3}$"
CARD = r"[0-9]++(?:[\x20-][0-9]++)*+"
PHONE = r"\+[0-9][\x20().0-9-]+[0-9]"
TERM = r"[\p{L}\p{N}]+"
KINDS = ("email", "ip", "card", "phone")

#: Different texts that must hold both a term and a class before the term can count as revealing.
SUPPORT = 3
GENERALISE, REMOVE = 0.8, 0.98

SPAN = "array<struct<start:int,end:int,value:string>>"


def matches(text: Column, pattern: str, wanted: Callable[[Column], Column] = Column.isNotNull) -> Column:
    """All ``wanted`` matches with their places, in code points: ``start``, ``end`` (exclusive), ``value``."""
    found = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    pairs = F.arrays_zip(F.split(text, pattern, -1).alias("gap"), found.alias("value"))
    start = F.struct(F.lit(0).alias("at"), F.array().cast(SPAN).alias("spans"))

    def step(seen: Column, pair: Column) -> Column:
        first = seen["at"] + F.char_length(pair["gap"])
        last = first + F.char_length(pair["value"])
        span = F.struct(first.alias("start"), last.alias("end"), pair["value"].alias("value"))
        return F.struct(F.coalesce(last, first).alias("at"), F.when(wanted(pair["value"]), F.concat(seen["spans"], F.array(span))).otherwise(seen["spans"]).alias("spans"))

    return F.when(F.size(found) > 0, F.aggregate(pairs, start, step, lambda seen: seen["spans"])).otherwise(F.array().cast(SPAN))


def _luhn(value: Column) -> Column:
    """Whether 14 to 19 digits pass the Luhn check."""
    digits = F.reverse(F.regexp_replace(value, "[^0-9]", ""))
    length = F.char_length(digits)

    def add(total: Column, i: Column) -> Column:
        digit = F.ascii(F.substring(digits, i, F.lit(1))) - 48
        doubled = digit * 2 - F.when(digit > 4, 9).otherwise(0)
        return total + F.when(i % 2 == 0, doubled).otherwise(digit)

    total = F.aggregate(F.sequence(F.lit(1), F.least(length, F.lit(19))), F.lit(0), add)
    return length.between(14, 19) & (total % 10 == 0)


def _phone(value: Column) -> Column:
    return F.char_length(F.regexp_replace(value, "[^0-9]", "")).between(10, 15)


def personal_spans(text: Column) -> Column:
    """Personal data by pattern, ordered by start and kind: ``start``, ``order``, ``end``, ``value``."""
    digits, empty = text.rlike("[0-9]"), F.array().cast(SPAN)
    found = (
        F.when(F.contains(text, F.lit("@")), matches(text, EMAIL)).otherwise(empty),
        F.when(digits, F.filter(matches(text, IP), lambda s: s["value"].rlike(IP_VALID))).otherwise(empty),
        F.when(digits, F.filter(matches(text, CARD), lambda s: _luhn(s["value"]))).otherwise(empty),
        F.when(F.contains(text, F.lit("+")), F.filter(matches(text, PHONE), lambda s: _phone(s["value"]))).otherwise(empty),
    )

    def ordered(spans: Column, order: int) -> Column:
        return F.transform(spans, lambda s: F.struct(s["start"].alias("start"), F.lit(order).alias("order"), s["end"].alias("end"), s["value"].alias("value")))

    return F.array_sort(F.concat(*[ordered(spans, order) for order, spans in enumerate(found)]))


def _blanked(text: Column, spans: Column) -> Column:
    """``text`` with spaces in place of ``spans``, so that all other words keep their places."""
    start = F.struct(F.lit(0).alias("at"), F.array().cast("array<string>").alias("parts"))

    def step(seen: Column, span: Column) -> Column:
        kept = F.substring(text, seen["at"] + 1, F.greatest(span["start"] - seen["at"], F.lit(0)))
        blank = F.repeat(F.lit(" "), F.greatest(span["end"] - F.greatest(span["start"], seen["at"]), F.lit(0)))
        return F.struct(F.greatest(seen["at"], span["end"]).alias("at"), F.concat(seen["parts"], F.array(kept, blank)).alias("parts"))

    return F.aggregate(spans, start, step, lambda seen: F.concat(F.array_join(seen["parts"], ""), F.substring(text, seen["at"] + 1, F.char_length(text))))


def _classes(spans: Column) -> Column:
    """The distinct values of ``spans``, their groups and their kinds."""

    def of(span: Column) -> Column:
        value, digits = span["value"], F.regexp_replace(span["value"], "[^0-9]", "")
        group = (
            F.when(span["order"] == 0, F.lower(F.substring_index(value, "@", -1))).when(span["order"] == 1, F.substring_index(value, ".", 3))
            .when(span["order"] == 2, F.substring(digits, 1, 6)).otherwise(F.substring(digits, F.lit(1), F.char_length(digits) - 4))
        )
        kind = span["order"].cast("string")
        return F.array(kind, F.concat_ws(" in ", kind, group), F.concat_ws(" is ", kind, value))

    return F.array_distinct(F.flatten(F.transform(spans, of)))


def _terms(text: Column) -> Column:
    return F.array_distinct(F.regexp_extract_all(F.lower(text), F.lit(TERM), F.lit(0)))


def find_personal(documents: DataFrame) -> DataFrame:
    """``documents`` reduced to ``doc_id``, ``tid`` (digest of the text), ``spans`` and, where there are
    any, the text ``around`` them, with spaces in their place.
    """
    text = F.coalesce("text", F.lit(""))
    found = documents.select("doc_id", text.alias("text")).withColumn("tid", F.unhex(F.md5("text"))).withColumn("spans", personal_spans(F.col("text")))
    return found.select("doc_id", "tid", "spans", F.when(F.size("spans") > 0, _blanked(F.col("text"), F.col("spans"))).alias("around"))


def disclosures(documents: DataFrame, texts: DataFrame, threshold: float = GENERALISE, support: int = SUPPORT) -> DataFrame:
    """Terms of ``texts`` that reveal a class of protected values in them: ``tid``, ``term``, ``disclosure``.

    ``texts`` has each text with personal data once: ``tid``, ``rows`` (how many rows of
    ``documents`` have it), ``spans`` and ``around``. A pair needs at least ``support`` different
    texts, so that copies of one text prove nothing, and more than chance would give one term in
    as many as there are documents.
    """
    n = documents.count() + 1
    spoken = texts.select("tid", "rows", F.explode(_terms(F.col("around"))).alias("term"))
    repeated = spoken.groupBy("term").agg(F.count("*").alias("texts"), F.sum("rows").alias("near_uses")).where(F.col("texts") >= support)
    uses = documents.select(F.explode(_terms(F.col("text"))).alias("term")).groupBy("term").agg(F.count("*").alias("term_uses"))
    # No class is rarer than ``support`` texts. A term that is used too often without any personal
    # data to reveal even such a class, as all common words are, needs no further look.
    least = (support / n) ** (1 - threshold)
    telling = keep(
        repeated.join(uses, "term").where((F.col("near_uses") + 1) / (F.col("term_uses") + 1) >= least).select("term", "term_uses"), "terms"
    )

    # Classes that occur in the same texts tell the same, so one of them stands for all.
    held = texts.select("tid", "rows", F.explode(_classes(F.col("spans"))).alias("class"))
    classes = (
        held.groupBy("class").agg(F.count("*").alias("texts"), F.sum("rows").alias("class_uses"), F.bit_xor(F.xxhash64("tid")).alias("which"))
        .where(F.col("texts") >= support).groupBy("texts", "class_uses", "which").agg(F.min("class").alias("class")).select("class", "class_uses")
    )
    classes = keep(classes, "classes")
    pairs = keep(
        spoken.join(small(telling.select("term")), "term").join(held.join(small(classes.select("class")), "class").select("tid", "class"), "tid"), "pairs"
    )
    share = F.col("class_uses") / n
    told = F.log((F.col("together") + share) / (F.col("term_uses") + 1) / share) / -F.log(share)
    revealing = (
        pairs.groupBy("class", "term").agg(F.count("*").alias("texts"), F.sum("rows").alias("together")).where(F.col("texts") >= support)
        .join(classes, "class").join(telling, "term").where(-F.log(share) * F.col("texts") >= F.log(F.lit(n)))
        .select("class", "term", told.alias("disclosure")).where(F.col("disclosure") >= threshold)
    )
    return pairs.join(revealing, ["class", "term"]).groupBy("tid", "term").agg(F.max("disclosure").alias("disclosure"))


def sensitive_spans(documents: DataFrame) -> DataFrame:
    """Per row of ``documents`` (``doc_id``, ``text``): ``tid``, ``spans`` by pattern and ``revealing`` spans.

    ``revealing`` holds ``start``, ``end``, ``value`` and ``disclosure`` of every occurrence of a
    term that gives a protected value of the text away. NULL text is read as empty; every row
    gives one row.
    """
    found = keep(find_personal(documents), "personal")
    dirty = found.where("around is not null")
    copies = dirty.groupBy("tid").agg(F.count("*").alias("rows"))
    texts = keep(dirty.select("tid", "spans", "around").dropDuplicates(["tid"]).join(copies, "tid"), "texts")
    told = disclosures(documents, texts).groupBy("tid").agg(F.map_from_entries(F.collect_list(F.struct("term", "disclosure"))).alias("told"))
    places = matches(F.col("around"), TERM, lambda value: F.map_contains_key("told", F.lower(value)))
    revealing = F.transform(places, lambda t: F.struct(t["start"].alias("start"), t["end"].alias("end"), F.lower(t["value"]).alias("value"), F.element_at("told", F.lower(t["value"])).alias("disclosure")))
    placed = texts.join(told, "tid").select("tid", revealing.alias("revealing"))
    clean = found.where("around is null").select("doc_id", "tid", "spans", F.lit(None).cast(placed.schema["revealing"].dataType).alias("revealing"))
    return clean.unionByName(dirty.select("doc_id", "tid", "spans").join(placed, "tid", "left"))


def redact(text: Column, spans: Column, revealing: Column) -> Column:
    """Replace spans: personal data by its kind, revealing terms by ``[word]`` or nothing."""
    labels = F.array(*[F.lit(f"[{k}]") for k in KINDS])
    cuts = F.array_sort(F.concat(
        F.transform(spans, lambda s: F.struct(s["start"].alias("start"), s["end"].alias("end"), F.element_at(labels, s["order"] + 1).alias("label"))),
        F.transform(F.coalesce(revealing, F.array().cast("array<struct<start:int,end:int,value:string,disclosure:double>>")), lambda s: F.struct(
            s["start"].alias("start"), s["end"].alias("end"), F.when(s["disclosure"] >= REMOVE, "").otherwise("[word]").alias("label"))),
    ))
    start = F.struct(F.lit(0).alias("at"), F.array().cast("array<string>").alias("parts"))

    def step(seen: Column, cut: Column) -> Column:
        kept = F.substring(text, seen["at"] + 1, F.greatest(cut["start"] - seen["at"], F.lit(0)))
        label = F.when(cut["start"] >= seen["at"], cut["label"]).otherwise("")
        return F.struct(F.greatest(seen["at"], cut["end"]).alias("at"), F.concat(seen["parts"], F.array(kept, label)).alias("parts"))

    return F.aggregate(cuts, start, step, lambda seen: F.concat(F.array_join(seen["parts"], ""), F.substring(text, seen["at"] + 1, F.char_length(text))))


def sanitise(documents: DataFrame) -> DataFrame:
    """``documents`` with personal data and revealing terms taken out of ``text``; other columns stay.

    Rows without personal data pass through as they are, so only the others are shuffled.
    """
    dirty = F.coalesce(F.size(personal_spans(F.coalesce("text", F.lit("")))) > 0, F.lit(False))
    changes = sensitive_spans(documents.select("doc_id", "text")).where(F.size("spans") > 0).select("tid", "spans", "revealing").dropDuplicates(["tid"])
    changes = changes.select(F.struct("tid", "spans", "revealing").alias("_change"))
    cleaned = documents.where(dirty).join(changes, F.unhex(F.md5("text")) == F.col("_change.tid"))
    cleaned = cleaned.withColumn("text", redact(F.col("text"), F.col("_change.spans"), F.col("_change.revealing"))).drop("_change")
    return documents.where(~dirty).unionByName(cleaned)


def document_personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """List the personal data and revealing terms of every document."""
    found = sensitive_spans(read_documents(spark, folder))
    names = F.array(*[F.lit(k) for k in KINDS])
    base = F.transform("spans", lambda s: F.struct(s["start"].alias("start"), s["order"].alias("order"), s["end"].alias("end"), F.element_at(names, s["order"] + 1).alias("kind")))
    added = F.transform("revealing", lambda s: F.struct(s["start"].alias("start"), F.lit(len(KINDS)).alias("order"), s["end"].alias("end"), F.lit("term").alias("kind")))

    def written(spans: Column) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


    def count(order: int) -> Column:
        return F.size(F.filter("spans", lambda s: s["order"] == order)).cast("long")

    every = F.when(F.col("revealing").isNull(), base).otherwise(F.array_sort(F.concat(base, added)))
    return found.select(
        "doc_id", *[count(order).alias(f"n_{kind}") for order, kind in enumerate(KINDS)],
        F.sha2(written(base), 256).alias("base_sha256"), written(every).alias("spans"),
    )
