"""From raw documents to packed training sequences.

Each stage takes the documents that the one before it kept and is written before the next one
starts, so a failure costs one stage at most.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from salesmart.llm.decontaminate import without_benchmark
from salesmart.llm.packing import pack_with_ids
from salesmart.llm.privacy import sanitise
from salesmart.llm.quality import good_documents
from salesmart.llm.similar import keep_one
from salesmart.llm.tables import keep, read_table, vocabulary


def quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that the quality classifier rejects."""
    return good_documents(docs, read_table(spark, sf_dir, "labels"))


def near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of near copies."""
    return keep_one(docs)


def benchmark(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that hold passages of the benchmark."""
    return without_benchmark(docs, read_table(spark, sf_dir, "benchmark"))


def personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Take personal data, and words that give it away, out of the texts."""
    return sanitise(docs).withColumn("n_chars", F.char_length("text").cast("long"))


def packing(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Place every document in a training sequence, and give the token ids to train on."""
    return pack_with_ids(docs, vocabulary(None, "byte_bpe_50k.json"))


STAGES = [
    ("quality", quality),
    ("near copies", near_copies),
    ("benchmark", benchmark),
    ("personal data", personal_data),
    ("packing", packing),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents of ``sf_dir``."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = keep(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
