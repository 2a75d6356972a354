"""Large ids beside a NULL id stay as they are, and no document is lost for them."""

import numpy as np

from salesmart.llm import chat, credentials, packing, similar, wavelet
from salesmart.llm.tables import vocabulary
from tests.llm.cases import prose

IDS = [2**60 + 1, None, 2**60 + 3]


def test_large_ids_come_back_unchanged(spark):
    documents = spark.createDataFrame([(i, prose(n, 60)) for n, i in enumerate(IDS)], "doc_id long, text string").coalesce(1)
    packed = packing.pack_documents(documents, vocabulary(None, "byte_bpe_50k.json"))
    for found in (similar.near_duplicates(documents), similar.keep_one(documents), credentials.find_secrets(documents, None), packed):
        assert {r.doc_id for r in found.collect()} == set(IDS) and found.schema["doc_id"].dataType == documents.schema["doc_id"].dataType
    # Made-up turns.
    turns = spark.createDataFrame([(i, i, "user", "hello") for i in IDS], "conv_id long, turn long, role string, text string").coalesce(1)
    assert {(r.conv_id, r.turn) for r in chat.repair(turns).collect()} == {(i, i) for i in IDS}


def test_one_document_of_each_class_stays(spark):
    same, other = prose(1, 200), prose(2, 200)
    rows = [(7, same), (7, f"{same} end"), (None, other), (None, f"{other} end"), (9, same)]
    kept = similar.keep_one(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted(str(r.doc_id) for r in kept) == ["7", "None"]


def test_ids_of_a_large_vocabulary():
    ids = np.array([70_000, 3, 131_071, 70_000])
    matrix = wavelet.WaveletMatrix.build(ids, 17)
    assert matrix.ids().tolist() == ids.tolist() and matrix.count(70_000) == 2 and matrix.access(2) == 131_071
