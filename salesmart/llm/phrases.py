"""Phrases whose words occur together more often than their parts suggest, from merged stripes.

A stripe belongs to a prefix (no word, or the first words of a phrase) and counts the words that
follow it. Each task builds stripes for its texts, stripes of one prefix are merged element by
element, and everything needed is read from the merged stripes: an entry is the frequency of the
prefix with that next word, the total of the empty prefix is the number of words, and the largest
entry says whether a longer phrase takes the place of a shorter one.

Prefixes grow by one word at a time. A phrase can only be frequent if it is so without its first
and without its last word, so each pass looks those two up in a bitmap of fixed size and counts
no other extensions. A bit that two phrases share lets an extension be counted in vain; none is
ever missed.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from salesmart.llm.tables import keep, read_table

WORDS = 5
LEAST = 100
TOP = 2000
#: Bytes of text that are counted at once.
SLICE = 16_000_000
#: Bits of the map of frequent phrases; more of them make useless extensions rarer.
BITS = 2**27
#: Parts that the stripe of the empty prefix is cut into, by next word, and those of heavy prefixes:
#: ones that stand at more than one in ``HEAVY`` words, of which there are at most ``HEAVY``.
WHOLE_PARTS, HEAVY_PARTS, HEAVY = 1024, 64, 1000
#: Stripes travel in bundles, one for each bucket of prefixes.
BUCKETS = 4096
#: Entries of a bucket that are held before they are added up.
HELD = 2_000_000

#: What a byte is: 0 part of a word, 1 between words, 2 between pieces.
KIND = np.zeros(256, np.uint8)
KIND[[0x20, 0x09]] = 1
KIND[[*b".,;:!?", *range(0x0A, 0x0E)]] = 2
SMALL = np.arange(256, dtype=np.uint8)
SMALL[ord("A") : ord("Z") + 1] += 32

#: ``next`` holds words with a space between them.
STRIPE = pa.struct({"lang": pa.string(), "prefix": pa.string(), "next": pa.string(), "counts": pa.list_(pa.int64())})


def _hashes(words: pa.Array) -> np.ndarray:
    return pd.util.hash_array(words.to_numpy(zero_copy_only=False).astype(object), categorize=False)


def _join_hashes(parts: list[np.ndarray]) -> np.ndarray:
    total = parts[0]
    for part in parts[1:]:
        total = (total ^ (total >> np.uint64(29))) * np.uint64(0x9FB21C651E98DF25) + part
    return total ^ (total >> np.uint64(32))


def split_words(texts: pa.Array) -> tuple[pa.Array, np.ndarray, np.ndarray, np.ndarray]:
    """All words of ``texts`` in a row: distinct words, and per word its number, its piece and its text."""
    texts = pc.fill_null(texts, "").cast(pa.large_string())
    ends = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset : texts.offset + len(texts) + 1]
    data = np.frombuffer(texts.buffers()[2] or b"", np.uint8)[ends[0] : ends[-1]]
    kind, ends = KIND[data], ends - ends[0]
    inside = kind == 0
    first = inside.copy()
    first[1:] &= ~inside[:-1]
    opening = ends[:-1][ends[:-1] < ends[1:]]
    first[opening] = inside[opening]
    starts = np.flatnonzero(first)
    text = np.searchsorted(ends, starts, side="right") - 1
    piece = (kind == 2).cumsum()[starts] + text
    letters = SMALL[data[inside]]
    offsets = np.append(inside.cumsum()[starts] - 1, len(letters)).astype(np.int64)
    words = pa.LargeStringArray.from_buffers(len(starts), pa.py_buffer(offsets), pa.py_buffer(letters)).dictionary_encode()
    return words.dictionary.cast(pa.string()), words.indices.to_numpy().astype(np.int64), piece, text


def _stripes(langs: pa.Array, texts: pa.Array, size: int, known: tuple[np.ndarray, np.ndarray] | None) -> pa.RecordBatch | None:
    """Stripes of all prefixes of ``size`` words in ``texts``, by bucket; ``known`` is what ``frequent_bits`` gives."""
    words, word, piece, text = split_words(texts)
    langs = langs.dictionary_encode()
    lang = langs.indices.to_numpy().astype(np.int64)[text]
    at = np.arange(max(0, len(word) - size))
    at = at[piece[at] == piece[at + size]]
    hashes = _hashes(words)
    kinds, inner = _hashes(langs.dictionary), np.arange(len(word) - size + 1) if len(word) > size else at
    phrase = _join_hashes([kinds[lang[inner[: len(word)]]], *(hashes[word[inner + i]] for i in range(size))])
    parts = (hashes % np.uint64(HEAVY_PARTS if size else WHOLE_PARTS)).astype(np.int64)[word[size:]]
    if known is not None and len(at):
        # Places whose next ``size`` words are frequent, and which are followed by such a place.
        place = phrase % np.uint64(BITS)
        frequent = (known[0][place >> np.uint64(3)] >> (place & np.uint64(7)).astype(np.uint8)) & 1 == 1
        at = at[frequent[at] & frequent[at + 1]]
        parts *= np.isin(phrase[: len(parts)], known[1])
    if not len(at):
        return None
    following = word[at + size]
    code, width = lang[at], len(langs.dictionary)
    for step, count in [*((word[at + i], len(words)) for i in range(size)), (parts[at], WHOLE_PARTS), (following, len(words))]:
        if width * count >= 2**62:
            code = np.unique(code, return_inverse=True)[1]
            width = len(code)
        code, width = code * count + step, width * count
    code, sample, counts = np.unique(code, return_index=True, return_counts=True)
    stripe = code // len(words)
    heads = np.flatnonzero(np.append(True, stripe[1:] != stripe[:-1]))
    first = at[sample[heads]]
    prefix = [words.take(pa.array(word[first + i])) for i in range(size)]
    stripes = _as_stripes(
        langs.dictionary.take(pa.array(lang[first])).cast(pa.string()), pc.binary_join_element_wise(*prefix, " ") if prefix else pa.array([""] * len(first)),
        np.append(heads, len(code)), words.take(pa.array(following[sample])), counts,
    )
    bucket = ((phrase[first] + parts[first].astype(np.uint64)) % np.uint64(BUCKETS)).astype(np.int32)
    order = np.argsort(bucket, kind="stable")
    bundles = np.flatnonzero(np.append(True, np.diff(bucket[order]) != 0))
    bundled = pa.ListArray.from_arrays(pa.array(np.append(bundles, len(order)), pa.int32()), stripes.take(pa.array(order)))
    return pa.RecordBatch.from_arrays([pa.array(bucket[order][bundles]), bundled], ["bucket", "stripes"])


def _as_stripes(lang: pa.Array, prefix: pa.Array, offsets: np.ndarray, following: pa.Array, counts: np.ndarray) -> pa.StructArray:
    """Stripes whose entries lie in ``following`` and ``counts`` from one offset to the next."""
    offsets = pa.array(offsets, pa.int32())
    joined = pc.binary_join(pa.ListArray.from_arrays(offsets, following), " ")
    return pa.StructArray.from_arrays([lang, prefix, joined, pa.ListArray.from_arrays(offsets, pa.array(counts, pa.int64()))], fields=list(STRIPE))


def _merge(stripes: pa.StructArray, least: int) -> tuple[pa.StructArray, np.ndarray]:
    """Add up the stripes of each prefix, entry by entry, and their totals. Entries under ``least`` go."""
    lang, prefix, following, counts = stripes.flatten()
    langs, prefixes = lang.dictionary_encode(), prefix.dictionary_encode()
    own, first, stripe = np.unique(
        langs.indices.to_numpy().astype(np.int64) * len(prefixes.dictionary) + prefixes.indices.to_numpy(), return_index=True, return_inverse=True
    )
    values = counts.flatten().to_numpy()
    stripe = np.repeat(stripe, pc.list_value_length(counts).to_numpy())
    words = pc.split_pattern(following, " ").flatten().dictionary_encode()
    code = stripe * len(words.dictionary) + words.indices.to_numpy()
    order = np.argsort(code, kind="stable")
    heads = np.flatnonzero(np.append(True, np.diff(code[order]) != 0))
    sums, code = np.add.reduceat(values[order], heads), code[order][heads]
    totals = np.add.reduceat(sums, np.searchsorted(code, np.arange(len(own)) * len(words.dictionary)))
    sums, code = sums[sums >= least], code[sums >= least]
    offsets = np.searchsorted(code, np.arange(len(own) + 1) * len(words.dictionary))
    chosen = pa.array(first)
    return _as_stripes(lang.take(chosen), prefix.take(chosen), offsets, words.dictionary.take(pa.array(code % len(words.dictionary))), sums), totals


def merged_stripes(documents: DataFrame, size: int, least: int, known: tuple[np.ndarray, np.ndarray] | None) -> DataFrame:
    """Stripes of all prefixes of ``size`` words over the whole corpus; heavy ones are in several parts.

    ``next`` and ``counts`` hold the entries of at least ``least``, ``total`` the sum of all.
    """
    known = documents.sparkSession.sparkContext.broadcast(known)

    def build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes = pc.fill_null(pc.binary_length(batch["text"]), 0).to_numpy(zero_copy_only=False).astype(np.int64)
            cuts = np.flatnonzero(np.diff(np.concatenate([[-1], sizes.cumsum() // SLICE])))
            for start, stop in zip(cuts, [*cuts[1:], len(batch)]):
                part = batch.slice(start, stop - start)
                found = _stripes(part["lang"], part["text"], size, known.value)
                if found is not None:
                    yield found

    def merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, entries, bucket = [], 0, None

        def finish() -> pa.RecordBatch:
            stripes, totals = _merge(pa.concat_arrays(held), least)
            return pa.RecordBatch.from_arrays([*stripes.flatten(), pa.array(totals)], [*(field.name for field in STRIPE), "total"])

        for batch in batches:
            for number, stripes in zip(batch["bucket"].to_pylist(), batch["stripes"]):
                if number != bucket and held:
                    yield finish()
                    held, entries = [], 0
                bucket = number
                held.append(stripes.values.cast(STRIPE))
                entries += len(held[-1].field("counts").flatten())
                if entries > HELD:
                    held, entries = [_merge(pa.concat_arrays(held), 0)[0]], 0
        if held:
            yield finish()

    stripe = "lang string, prefix string, next string, counts array<long>"
    bundles = documents.mapInArrow(build, f"bucket int, stripes array<struct<{stripe.replace(' ', ': ').replace(',: ', ', ')}>>")
    return bundles.repartition("bucket").sortWithinPartitions("bucket").mapInArrow(merge, f"{stripe}, total long")


def frequent_bits(phrases: DataFrame, heavy: int) -> tuple[np.ndarray, np.ndarray]:
    """A bitmap of ``BITS`` bits with one set for each of ``phrases`` (``lang``, ``phrase``, ``count``), and the hashes of those that occur more than ``heavy`` times."""

    def places(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if len(batch):
                split = pc.split_pattern(batch["phrase"], " ")
                words = _hashes(split.flatten()).reshape(len(batch), -1)
                phrase = _join_hashes([_hashes(batch["lang"]), *words.T])
                place = (phrase % np.uint64(BITS)).astype(np.int64) + 1
                yield pa.RecordBatch.from_arrays([pa.array(phrase.view(np.int64)), pa.array(place), batch["count"]], ["phrase", "place", "count"])

    placed = phrases.select("lang", "phrase", "count").mapInArrow(places, "phrase long, place long, count long")
    blocks = placed.groupBy(F.bitmap_bucket_number("place").alias("block")).agg(
        F.bitmap_construct_agg(F.bitmap_bit_position("place")).alias("bits")
    )
    bits = np.zeros(BITS // 8, np.uint8)
    for block, part in blocks.collect():  # at most BITS / 32768 rows of 4 KB
        bits[(block - 1) * 4096 : block * 4096] = np.frombuffer(part, np.uint8)
    often = [row.phrase for row in placed.where(F.col("count") > heavy).select("phrase").collect()]
    return bits, np.array(often, np.int64).view(np.uint64)


def frequent_phrases(documents: DataFrame, words: int = WORDS, least: int = LEAST) -> tuple[DataFrame, DataFrame]:
    """Phrases of 1 to ``words`` words that occur at least ``least`` times, and the number of words, per ``lang``.

    Gives ``lang``, ``size``, ``prefix``, ``phrase``, ``count``; and ``lang``, ``n``.
    """
    documents = documents.select(F.coalesce("lang", F.lit("und")).alias("lang"), "text")
    levels, known, sizes, heavy = [], None, None, 0
    for size in range(words):
        stripes = keep(merged_stripes(documents, size, least, known), f"stripes-{size}")
        if not size:
            sizes = stripes.groupBy("lang").agg(F.sum("total").alias("n"))
            heavy = max(least, (sizes.agg(F.sum("n")).first()[0] or 0) // HEAVY)
        entries = F.arrays_zip(F.split("next", " ", -1).alias("next"), "counts")
        level = stripes.where(F.size("counts") > 0).select("lang", "prefix", F.explode(entries).alias("entry")).select(
            "lang", F.lit(size + 1).alias("size"), "prefix", F.concat("prefix", F.lit(" " if size else ""), "entry.next").alias("phrase"),
            F.col("entry.counts").alias("count"),
        )
        levels.append(level)
        if size + 1 < words:
            known = frequent_bits(level, heavy)
            if not known[0].any():
                break
    phrases = levels[0]
    for level in levels[1:]:
        phrases = phrases.unionAll(level)
    return phrases, sizes


def _words(phrase: Column, start: int | Column, length: int | Column) -> Column:
    return F.array_join(F.slice(F.split(phrase, " ", -1), start, length), " ")


def collocations(documents: DataFrame, words: int = WORDS, least: int = LEAST, top: int = TOP) -> DataFrame:
    """The ``top`` phrases of each language in ``documents`` (``lang``, ``text``) by how well their words hold together.

    Texts are cut at punctuation and line ends, and words at blanks; A to Z are read as small
    letters. A phrase of 2 to ``words`` words that occurs ``a`` >= ``least`` times is cut in two
    where its score ``1000 * a * n / (l * r)``, rounded down, is least (then, first): ``l`` and ``r``
    are the frequencies of the two parts and ``n`` the number of words. Phrases that only occur
    inside one longer phrase are left out. Equal scores are ordered by frequency, then phrase.

    NULL text is empty, NULL language is ``und``, and repeated rows count as often as they occur.
    An empty table gives no rows.
    """
    phrases, sizes = frequent_phrases(documents, words, least)
    phrases = keep(phrases, "phrases")
    counts = phrases.select("lang", "phrase", "count")
    # Every longer phrase holds its prefix and its suffix; one more word each time reaches all.
    longer = phrases.where("size > 2").select("lang", "count", F.explode(F.array("prefix", _words(F.col("phrase"), 2, F.col("size") - 1))).alias("phrase"))
    longest = longer.groupBy("lang", "phrase").agg(F.max("count").alias("longer"))
    candidates = phrases.where("size > 1").join(longest, ["lang", "phrase"], "left").where("longer is null or longer < count")
    cuts = candidates.select("lang", "phrase", F.col("count").alias("a"), "size", F.explode(F.sequence(F.lit(1), F.col("size") - 1)).alias("k")).select(
        "lang", "phrase", "a", "k", _words(F.col("phrase"), 1, F.col("k")).alias("left"), _words(F.col("phrase"), F.col("k") + 1, F.col("size") - F.col("k")).alias("right")
    )
    scored = (
        cuts.join(counts.toDF("lang", "left", "l"), ["lang", "left"]).join(counts.toDF("lang", "right", "r"), ["lang", "right"])
        .join(F.broadcast(sizes), "lang")  # one row per language
        .withColumn("score", F.expr("cast(1000 as decimal(4,0)) * cast(a as decimal(17,0)) * cast(n as decimal(17,0)) div (cast(l as decimal(19,0)) * cast(r as decimal(19,0)))"))
    )
    best = scored.groupBy("lang", "phrase").agg(F.min(F.struct("score", "k", "a", "l", "r", "n")).alias("cut")).select("lang", "phrase", "cut.*")
    order = "order by score desc, a desc, phrase"
    # First within 64 parts of each language, so that no task sorts a whole language.
    some = best.withColumn("part", F.pmod(F.xxhash64("phrase"), F.lit(64))).withColumn("rank", F.expr(f"row_number() over (partition by lang, part {order})")).where(F.col("rank") <= top)
    ranked = some.withColumn("rank", F.expr(f"cast(row_number() over (partition by lang {order}) as long)")).where(F.col("rank") <= top)
    return ranked.select("lang", "rank", "phrase", "a", "l", "r", "n", "score")


def corpus_collocations(spark: SparkSession, folder: str) -> DataFrame:
    """The strongest phrases of each language of the corpus."""
    return collocations(read_table(spark, folder, "documents"))
