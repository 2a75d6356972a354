"""Text quality classifier: hashed word n-grams and logistic regression.

Words and punctuation runs are hashed by Spark; unigrams and bigrams of those hashes index
one weight vector, so a score is a sparse dot product. The weights are learned with
follow-the-regularised-leader (FTRL-proximal) updates, one labelled document at a time, on
a bounded sample of the labelled rows. A word equal to the one before it is read as one
repeat mark, so that repetition is recognised whatever word is repeated.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from salesmart.llm.tables import read_documents, read_table

#: A run of letters and digits, or a run of other visible characters.
TOKEN = r"[\p{L}\p{N}]+|[^\p{L}\p{N}\s]+"
REPEAT = np.uint64(0x9E3779B97F4A7C15)
MIX = np.uint64(0xD6E8FEB86659FD93)
#: Tokens scored at once; the arrays for one slice take about 20 MB.
TOKENS_PER_SLICE = 1 << 18


def token_hashes(text: Column) -> Column:
    """64-bit hashes of the tokens of a text, in order; none for NULL or empty text."""
    tokens = F.regexp_extract_all(F.coalesce(text, F.lit("")), F.lit(TOKEN), F.lit(0))
    return F.transform(tokens, lambda t: F.xxhash64(t))


def ngram_slots(hashes: np.ndarray, starts: np.ndarray, bits: int) -> tuple[np.ndarray, np.ndarray]:
    """Weight indexes of the unigrams and bigrams of concatenated documents.

    ``starts`` holds the offset of each document's first token. Returns one unigram and one
    bigram slot per token; the first token of a document pairs with a start mark.
    """
    words = hashes.astype(np.uint64, copy=True)
    before = np.empty_like(words)
    before[1:] = words[:-1]
    before[starts[starts < len(words)]] = 0
    words[words == before] = REPEAT
    shift = np.uint64(64 - bits)
    pairs = (before ^ (before >> np.uint64(29))) * MIX + words
    return (words * MIX) >> shift, ((pairs ^ (pairs >> np.uint64(31))) * MIX) >> shift


@dataclass(frozen=True)
class QualityModel:
    """Learned weights; ``scores`` works on batches of token-hash arrays."""

    weights: np.ndarray
    bias: float
    bits: int

    def scores(self, documents: list[np.ndarray]) -> np.ndarray:
        """Scores of ``documents``, taken in slices so that memory does not follow the batch size."""
        if not documents:
            return np.zeros(0)
        part = np.cumsum([len(d) for d in documents]) // TOKENS_PER_SLICE
        edges = [0, *(np.flatnonzero(np.diff(part)) + 1), len(documents)]
        return np.concatenate([self._slice_scores(documents[a:b]) for a, b in zip(edges, edges[1:])])

    def _slice_scores(self, documents: list[np.ndarray]) -> np.ndarray:
        sizes = np.fromiter(map(len, documents), np.int64, len(documents))
        margin = np.full(len(documents), self.bias)
        if sizes.sum():
            starts = np.concatenate([[0], np.cumsum(sizes)[:-1]])
            one, two = ngram_slots(np.concatenate(documents), starts, self.bits)
            total = np.concatenate([[0.0], np.cumsum(self.weights[one] + self.weights[two], dtype=np.float64)])
            margin += (total[starts + sizes] - total[starts]) / np.sqrt(np.maximum(2 * sizes, 1))
        return 1 / (1 + np.exp(-np.clip(margin, -30, 30)))


def fit_ftrl(
    documents: list[np.ndarray], labels: np.ndarray, bits: int = 20, epochs: int = 2,
    alpha: float = 0.3, beta: float = 1.0, l1: float = 0.02, l2: float = 0.1,
) -> QualityModel:
    """Fit a logistic regression with FTRL-proximal updates in the given document order."""
    z, n, bias = np.zeros(1 << bits), np.zeros(1 << bits), [0.0, 0.0]

    def current(z: np.ndarray, n: np.ndarray) -> np.ndarray:
        return np.where(np.abs(z) <= l1, 0.0, (np.sign(z) * l1 - z) / ((beta + np.sqrt(n)) / alpha + l2))

    def current_bias() -> float:
        return -bias[0] / ((beta + bias[1] ** 0.5) / alpha)

    examples = []
    for hashes in documents:
        slots = np.concatenate(ngram_slots(hashes, np.zeros(1, np.int64), bits)) if len(hashes) else np.zeros(0, np.uint64)
        slot, times = np.unique(slots, return_counts=True)
        examples.append((slot.astype(np.uint32), times / max(len(slots), 1) ** 0.5))
    for _ in range(epochs):
        for (slot, value), label in zip(examples, labels, strict=True):
            w = current(z[slot], n[slot])
            error = 1 / (1 + np.exp(-np.clip(w @ value + current_bias(), -30, 30))) - label
            grad = error * value
            grown = n[slot] + grad * grad
            z[slot] += grad - (np.sqrt(grown) - np.sqrt(n[slot])) / alpha * w
            n[slot] = grown
            step = ((bias[1] + error * error) ** 0.5 - bias[1] ** 0.5) / alpha
            bias[0] += error - step * current_bias()
            bias[1] += error * error
    return QualityModel(current(z, n).astype(np.float32), current_bias(), bits)


def train(labelled: DataFrame, max_documents: int = 12_000, bits: int = 20) -> QualityModel:
    """Learn from ``labelled`` (``text``, ``label`` 0 or 1).

    At most ``max_documents`` rows are used, chosen by a hash of their text, so the work and
    memory of training do not grow with the corpus. Rows without a label are ignored. With
    no labelled rows at all every text scores 0.5.
    """
    order = F.xxhash64(F.coalesce("text", F.lit("")))
    sample = (
        labelled.where("label in (0, 1)").select("text", F.col("label").cast("int").alias("label"), order.alias("rank"))
        .orderBy("rank", "label").limit(max_documents)
        .select("rank", "label", token_hashes(F.col("text")).alias("tokens")).coalesce(1)
    )

    def fit(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        rows = [(r, y, np.asarray(t, np.int64)) for b in batches for r, y, t in zip(b["rank"], b["label"], b["tokens"], strict=True)]
        rows.sort(key=lambda row: row[:2])
        model = fit_ftrl([t for _, _, t in rows], np.array([y for _, y, _ in rows]), bits)
        yield pd.DataFrame({"weights": [model.weights.tobytes()], "bias": [model.bias]})

    found = sample.mapInPandas(fit, "weights binary, bias double").first()
    if found is None:
        return QualityModel(np.zeros(1 << bits, np.float32), 0.0, bits)
    return QualityModel(np.frombuffer(bytes(found["weights"]), np.float32), found["bias"], bits)


def score(spark: SparkSession, model: QualityModel, text: Column) -> Column:
    """Probability that a text is of good quality; NULL and empty texts get the bias alone."""
    shared = spark.sparkContext.broadcast(model)

    @F.pandas_udf("double")
    def of(tokens: pd.Series) -> pd.Series:
        return pd.Series(shared.value.scores(list(tokens)))

    return of(token_hashes(text))


def is_held_out(doc_id: Column) -> Column:
    """A third of the documents, by a checksum of the id, whose labels are never learned from."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % 3 == 1, F.lit(False))


def learn_quality(documents: DataFrame, labels: DataFrame, max_documents: int = 12_000) -> QualityModel:
    """Learn ``labels.quality`` from the ``documents`` that are not held out.

    At most ``max_documents`` labelled ids are chosen first, by their hash, so that only the texts
    to learn from are moved.
    """
    known = labels.where(~is_held_out(F.col("doc_id")) & F.col("quality").isin(0, 1)).select("doc_id", F.col("quality").alias("label"))
    chosen = known.join(documents.select("doc_id"), "doc_id", "left_semi").orderBy(F.xxhash64("doc_id"), "doc_id", "label").limit(max_documents)
    return train(documents.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").select("text", "label"), max_documents)


def good_documents(documents: DataFrame, labels: DataFrame) -> DataFrame:
    """``documents`` that score at least one half; all columns stay."""
    model = learn_quality(documents, labels)
    return documents.where(score(documents.sparkSession, model, documents["text"]) >= 0.5)


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Score every whole document for quality, to filter or weight a training corpus."""
    documents = read_documents(spark, folder)
    model = learn_quality(documents, read_table(spark, folder, "labels"))
    scored = documents.select("doc_id", is_held_out(F.col("doc_id")).alias("held_out"), score(spark, model, F.col("text")).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))
