"""Near-duplicate join: texts whose word n-gram sets have a Jaccard similarity over a threshold.

1. Equal texts are one text, known by its digest.
2. MinHash signatures are cut into bands; texts that share a band are candidates.
3. Candidates compare their signatures a step at a time. After each step the posterior
   probability (uniform prior) that the similarity reaches the threshold is looked up, and
   the pair is dropped once that falls below the tolerance.
4. Linked survivors form clusters. Inside a cluster every pair is verified on the whole
   n-gram sets, so the reported links are exact.

Groups of any size are compared block against block, so no task holds more than two blocks.
"""

from __future__ import annotations

from collections.abc import Iterator
from math import comb

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from salesmart.llm.components import components
from salesmart.llm.groups import block_pairs, consecutive
from salesmart.llm.tables import keep, map_rows, read_documents

WORD = r"[\p{L}\p{N}]+"
NGRAM = 5
THRESHOLD = 0.8
BANDS, ROWS = 25, 5
STEP = 25
TOLERANCE = 1e-6
#: Rows of a block when signatures and when whole n-gram sets are compared.
SIGNATURE_BLOCK, BLOCK = 2048, 512


def word_hashes(text: Column) -> Column:
    """Hashes of the lower-cased words of a text, in order."""
    words = F.regexp_extract_all(F.lower(F.coalesce(text, F.lit(""))), F.lit(WORD), F.lit(0))
    return F.transform(words, lambda w: F.xxhash64(w))


def shingles(words: np.ndarray, size: int = NGRAM) -> np.ndarray:
    """Sorted distinct hashes of the word n-grams; a shorter text is one n-gram, an empty one none."""
    words = words.astype(np.uint64)
    if not len(words):
        return words
    size = min(size, len(words))
    total = np.zeros(len(words) - size + 1, np.uint64)
    for i in range(size):
        total = (total ^ (total >> np.uint64(32))) * np.uint64(0x9FB21C651E98DF25) + words[i : len(words) - size + 1 + i]
    return np.unique(total)


def _coefficients(count: int) -> tuple[np.ndarray, np.ndarray]:
    draw = np.random.default_rng(20240229)
    return draw.integers(1, 2**63, count, np.uint64) * np.uint64(2) + np.uint64(1), draw.integers(0, 2**63, count, np.uint64)


def signature(grams: np.ndarray, factors: np.ndarray, offsets: np.ndarray) -> bytes:
    """MinHash values (32 bits each) of a set of n-grams."""
    least = np.full(len(factors), 2**32 - 1, np.uint32)
    for i in range(0, len(grams), 2048):  # a very long text never needs a large matrix
        hashed = (np.multiply.outer(factors, grams[i : i + 2048]) + offsets[:, None]) >> np.uint64(32)
        np.minimum(least, hashed.min(axis=1).astype(np.uint32), out=least)
    return least.tobytes()


def matches_needed(threshold: float, tolerance: float, steps: list[int]) -> list[int]:
    """Fewest equal MinHash values, after each number of comparisons, that keep a pair alive.

    With a uniform prior and m of n equal values, P(similarity >= t) is P(Binomial(n + 1, t) <= m).
    """
    needed = []
    for n in steps:
        below, m = 0.0, 0
        while m <= n and (below := below + comb(n + 1, m) * threshold**m * (1 - threshold) ** (n + 1 - m)) < tolerance:
            m += 1
        needed.append(m)
    return needed


def surviving_pairs(left: np.ndarray, right: np.ndarray | None, needed: list[int], step: int) -> tuple[np.ndarray, np.ndarray]:
    """Row numbers of the pairs that no step of the comparison drops; ``right`` None: pairs within ``left``."""
    other = left if right is None else right
    equal = np.zeros((len(left), len(other)), np.int16)
    for k in range(step):
        equal += left[:, k, None] == other[None, :, k]
    a, b = np.nonzero(equal >= needed[0])
    if right is None:
        a, b = a[a < b], b[a < b]
    seen = equal[a, b].astype(np.int64)
    for i, least in enumerate(needed[1:], 1):
        seen += (left[a, i * step : (i + 1) * step] == other[b, i * step : (i + 1) * step]).sum(axis=1)
        a, b, seen = a[seen >= least], b[seen >= least], seen[seen >= least]
    return a, b


def roots(count: int, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Smallest row number connected to each of ``count`` rows by the pairs."""
    root = np.arange(count)
    while True:
        new = root.copy()
        np.minimum.at(new, a, root[b])
        np.minimum.at(new, b, root[a])
        new = new[new]
        if (new == root).all():
            return root
        root = new


def overlaps(sets: list[np.ndarray]) -> np.ndarray:
    """Sizes of the intersections of every two sets."""
    values, column, times = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    row = np.repeat(np.arange(len(sets)), list(map(len, sets)))
    order = np.argsort(column, kind="stable")
    row, column = row[order], column[order]
    shared = times[column] > 1
    row, column = row[shared], np.unique(column[shared], return_inverse=True)[1]
    common = np.zeros((len(sets), len(sets)), np.float32)
    width = max(1, min(8192, column[-1] + 1 if len(column) else 1))
    for start in range(0, column[-1] + 1 if len(column) else 0, width):
        i, j = np.searchsorted(column, [start, start + width])
        part = np.zeros((len(sets), width), np.float32)
        part[row[i:j], column[i:j] - start] = 1
        common += part @ part.T
    common[np.diag_indices(len(sets))] = list(map(len, sets))
    return common


def signatures(texts: DataFrame) -> DataFrame:
    """Add ``signature`` (NULL for a text without words) to ``doc_id``, ``tid``, ``words``."""
    factors, offsets = _coefficients(BANDS * ROWS)

    def sign(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            sets = [shingles(np.asarray(w, np.int64)) for w in batch["words"]]
            yield pd.DataFrame({
                "doc_id": batch["doc_id"], "tid": batch["tid"],
                "signature": pd.Series([signature(s, factors, offsets) if len(s) else None for s in sets], dtype=object),
            })

    return map_rows(texts, sign, texts.select("doc_id", "tid").schema.add("signature", "binary"))


def candidate_links(signed: DataFrame, threshold: float, tolerance: float) -> DataFrame:
    """Links (``a``, ``b``) that connect all candidate pairs which survive the pruning."""
    width = 4 * ROWS
    bands = signed.select("tid", F.explode(F.array(*[
        F.xxhash64(F.lit(i), F.substring("signature", 1 + i * width, width)) for i in range(BANDS)
    ])).alias("bucket"))
    # Buckets with the same members would compare the same pairs; one of them is enough.
    buckets = (
        bands.groupBy("bucket").agg(F.count("*").alias("size"), F.bit_xor(F.xxhash64("tid")).alias("x"), F.bit_xor(F.xxhash64(F.lit(7), "tid")).alias("y"))
        .where("size > 1").groupBy("size", "x", "y").agg(F.min("bucket").alias("bucket")).select("bucket", "size")
    )
    members = block_pairs(bands.join(buckets, "bucket"), F.col("bucket"), F.col("size"), F.col("tid"), SIGNATURE_BLOCK)
    needed = matches_needed(threshold, tolerance, list(range(STEP, BANDS * ROWS + 1, STEP)))

    def compare(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        found_a, found_b = [], []
        for group in consecutive(batches, "task"):
            if len(group) < 2:
                continue
            group = group.sort_values(["side", "tid"])
            values = np.frombuffer(b"".join(group["signature"]), np.uint32).reshape(len(group), -1)
            cut = len(group) if group["same"].iloc[0] else int((group["side"] == 0).sum())
            a, b = surviving_pairs(values[:cut], None if cut == len(group) and group["same"].iloc[0] else values[cut:], needed, STEP)
            if len(a):
                b = b if group["same"].iloc[0] else b + cut
                root, tid = roots(len(group), a, b), group["tid"].to_numpy()
                moved = np.nonzero(root != np.arange(len(group)))[0]
                found_a += list(tid[moved])
                found_b += list(tid[root[moved]])
            if len(found_a) > 10_000:
                yield pd.DataFrame({"a": found_a, "b": found_b})
                found_a, found_b = [], []
        yield pd.DataFrame({"a": pd.Series(found_a, dtype=object), "b": pd.Series(found_b, dtype=object)})

    placed = members.select("tid", "task", "side", "same").join(signed, "tid")
    return placed.repartition("task").sortWithinPartitions("task").mapInPandas(compare, "a binary, b binary")


def verified_links(clustered: DataFrame, threshold: float) -> DataFrame:
    """Exact links inside clusters: per text and task, its number of links and its root.

    ``clustered`` has ``tid``, ``component``, ``size`` and ``words``.
    """
    placed = block_pairs(clustered, F.col("component"), F.col("size"), F.col("tid"), BLOCK).select("tid", "task", "side", "same", "words")

    def verify(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for group in consecutive(batches, "task"):
            if len(group) < 2:
                continue
            sets = [shingles(np.asarray(w, np.int64)) for w in group["words"]]
            sizes, common = np.array(list(map(len, sets)), np.float64), overlaps(sets).astype(np.float64)
            linked = common / np.maximum(sizes[:, None] + sizes[None, :] - common, 1) >= threshold
            np.fill_diagonal(linked, False)
            if not group["same"].iloc[0]:
                side = group["side"].to_numpy()
                linked &= side[:, None] != side[None, :]
            tid = group["tid"].to_numpy()
            root = roots(len(group), *np.nonzero(linked))
            yield pd.DataFrame({"tid": tid, "links": linked.sum(axis=1), "root": tid[root]})[linked.any(axis=1)]

    return placed.repartition("task").sortWithinPartitions("task").mapInPandas(verify, "tid binary, links long, root binary")


def near_duplicates(documents: DataFrame, threshold: float = THRESHOLD, tolerance: float = TOLERANCE) -> DataFrame:
    """One row per row of ``documents`` (``doc_id``, ``text``): ``class_id``, ``n_links``, ``n_copies``,
    ``tid``, the digest of the text, and ``class``, the digest that stands for the class.

    Two different texts are linked when the Jaccard similarity of their sets of five-word
    runs is at least ``threshold``. ``n_links`` counts the different texts linked to this
    one; ``n_copies`` the rows with exactly this text; ``class_id`` is the smallest
    ``doc_id`` reachable over links and copies. NULL text is read as empty; texts without
    words are linked to nothing but are copies of equal texts. Rows with a repeated or NULL
    ``doc_id`` are kept; a class without any id has a NULL ``class_id``.
    """
    texts = documents.select("doc_id", F.coalesce("text", F.lit("")).alias("text")).withColumn("tid", F.unhex(F.md5("text")))
    signed = keep(signatures(texts.select("doc_id", "tid", word_hashes(F.col("text")).alias("words"))), "signatures")
    unique = signed.where("signature is not null").select("tid", "signature").dropDuplicates(["tid"])
    clusters = components(candidate_links(unique, threshold, tolerance))
    sizes = clusters.groupBy("component").agg(F.count("*").alias("size"))
    # The merge join is asked for so that memory and disk grow evenly with the corpus.
    members = texts.select("tid", "text").hint("merge").join(clusters.join(sizes, "component").withColumnRenamed("node", "tid"), "tid").dropDuplicates(["tid"])
    links = keep(verified_links(members.select("tid", "component", "size", word_hashes(F.col("text")).alias("words")), threshold), "links")
    classes = components(links.select(F.col("tid").alias("a"), F.col("root").alias("b")))
    counted = links.groupBy("tid").agg(F.sum("links").alias("n_links"))
    known = (
        signed.groupBy("tid").agg(F.min("doc_id").alias("least"), F.count("*").alias("n_copies"))
        .join(counted, "tid", "left").join(classes.withColumnRenamed("node", "tid"), "tid", "left")
        .withColumn("class", F.coalesce("component", "tid"))
    )
    named = known.groupBy("class").agg(F.min("least").alias("class_id"))
    return signed.select("doc_id", "tid").join(
        known.join(named, "class").select("tid", "class", "class_id", F.coalesce("n_links", F.lit(0)).alias("n_links"), "n_copies"), "tid"
    )


def keep_one(documents: DataFrame) -> DataFrame:
    """``documents`` with one row of each near-duplicate class: the one with the smallest ``doc_id``.

    All columns stay. Rows without an id come after all others, and equal ids are ordered by a
    digest of the text. An empty table stays empty.
    """
    first = F.min(F.struct(F.col("doc_id").isNull(), "doc_id", "tid"))
    kept = near_duplicates(documents.select("doc_id", "text")).groupBy("class").agg(first.alias("_kept")).select("_kept")
    same = documents["doc_id"].eqNullSafe(F.col("_kept.doc_id")) & (F.unhex(F.md5(F.coalesce(documents["text"], F.lit("")))) == F.col("_kept.tid"))
    return documents.join(kept, same, "left_semi").dropDuplicates(["doc_id", "text"])


def document_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Find the near-duplicate class of every document and its number of similar texts."""
    return near_duplicates(read_documents(spark, folder)).select("doc_id", "class_id", "n_links", "n_copies")
