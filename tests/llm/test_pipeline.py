from pyspark.sql import functions as F
from tokenizers import Tokenizer

import corpus_pipeline
from salesmart.llm.packing import pack_with_ids
from salesmart.llm.tables import vocabulary
from tests.conftest import data_dir


def test_packed_ids_are_the_texts(spark):
    rows = [(1, "one two three"), (1, "one two three"), (None, "no id"), (2**60 + 1, None), (3, "word " * 5000), (4, "")]
    path = vocabulary(None, "byte_bpe_50k.json")
    packed = pack_with_ids(spark.createDataFrame(rows, "doc_id long, text string"), path).collect()
    assert all(len(r.ids) == r.length for r in packed)

    whole = Tokenizer.from_file(path)
    expected = sorted((str(i), whole.encode(t or "", add_special_tokens=False).ids + [0]) for i, t in rows if i != 1)
    pieces = {}
    for r in sorted(packed, key=lambda r: r.start):
        if r.doc_id != 1:
            pieces.setdefault(str(r.doc_id), []).extend(r.ids)
    assert sorted(pieces.items()) == expected
    assert sum(r.doc_id == 1 for r in packed) == 2


def test_documents_become_full_sequences(spark):
    """On tables with NULLs, repeated rows and repeated ids."""
    packed = corpus_pipeline.run(spark, data_dir("odd"))
    known = spark.read.parquet(f"{data_dir('odd')}/documents.parquet").select("doc_id").distinct()
    assert packed.where("doc_id is not null").join(known, "doc_id", "left_anti").isEmpty()
    sequences = packed.groupBy("sequence_id").agg(
        F.sum("length").alias("length"), F.max(F.col("offset") + F.col("length")).alias("end"), F.sum(F.size("ids")).alias("ids")
    ).collect()
    assert sequences
    assert all(s.length == s.end == s.ids <= 2048 for s in sequences)
