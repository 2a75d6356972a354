"""Token counts of the compiled transducer against the tokenizers library."""

import json
import random

import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from salesmart.llm import counting
from salesmart.llm.tables import read_documents, vocabulary
from tests.conftest import data_dir
from tests.llm.cases import SCHEMA, odd_rows, prose

NAME = "word_bpe_49k.json"


def library_counts(texts: list[str | None]) -> list[int]:
    tokenizer = Tokenizer.from_file(vocabulary(None, NAME))
    return [len(one.ids) for one in tokenizer.encode_batch([text or "" for text in texts], add_special_tokens=False)]


def made_texts() -> list[str]:
    """Made-up texts of apostrophes, signs, marks and rare letters in any order."""
    draw, signs = random.Random(1), "'’srtvemld ab1!<|é́ñß東Ⅷ\nİ  "
    return ["".join(draw.choices(signs, k=draw.randrange(30))) for _ in range(5000)]


@pytest.mark.parametrize("chunk", [counting.CHUNK, 7])
def test_counts_equal_the_library(spark, chunk):
    texts = [*made_texts(), "they'rex we'll !'s ''s 'r 're'", "a<|endoftext|>b <|ENDOFTEXT|> <|startoftext|>", "a" * 500, prose(1, 3000), None, ""]
    documents = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = counting.count_tokens(documents, vocabulary(None, NAME), chunk=chunk).orderBy("doc_id").collect()
    assert [row.n_tokens for row in got] == library_counts(texts)
    assert [row.n_bytes for row in got] == [len((text or "").encode()) for text in texts]
    assert [row.over_limit for row in got] == [row.n_tokens > 2048 for row in got]


def test_counts_of_the_corpus(spark):
    folder = data_dir("sf0.001")
    texts = dict(map(tuple, read_documents(spark, folder).collect()))
    got = {row.doc_id: row.n_tokens for row in counting.document_token_counts(spark, folder).collect()}
    assert got == dict(zip(texts, library_counts([*texts.values()])))


def test_chunks_can_be_joined_in_any_grouping():
    counter = counting.transducer(vocabulary(None, NAME))
    text = "don't  stop <|endoftext|>naïvely\n" * 5
    for size in (1, 3, 10):
        maps = counting.chunk_maps(pa.array([text[i : i + size] for i in range(0, len(text), size)]), counter)
        for cut in range(len(maps) + 1):
            whole = counting.join_maps([counting.join_maps(maps[:cut], counter), counting.join_maps(maps[cut:], counter)], counter)
            assert counting.tokens_of(whole, counter) == library_counts([text])[0]


def test_states_are_made_anew_when_there_are_too_many(monkeypatch):
    monkeypatch.setattr(counting, "STATES", 20)
    counter = counting.CountingTransducer(vocabulary(None, NAME))
    words = prose(3, 200).split()
    assert [counter.count(word) for word in words] == library_counts(words)


def test_other_splits_are_refused(tmp_path):
    with open(vocabulary(None, NAME), encoding="utf-8") as file:
        content = json.load(file)
    content["pre_tokenizer"]["pretokenizers"][0]["pattern"]["Regex"] = r"\w+"
    path = tmp_path / "other.json"
    path.write_text(json.dumps(content))
    with pytest.raises(ValueError, match="splits texts"):
        counting.CountingTransducer(str(path))


@pytest.mark.parametrize("chunk", [counting.CHUNK, 1000])
def test_counts_of_odd_rows(spark, chunk):
    given = [*odd_rows(), (2**60 + 1, "a large id", None, None)]
    documents = spark.createDataFrame(given, SCHEMA)
    got = counting.count_tokens(documents, vocabulary(None, NAME), chunk=chunk).collect()
    assert sorted((str(r.doc_id), r.n_tokens) for r in got) == sorted((str(row[0]), n) for row, n in zip(given, library_counts([row[1] for row in given])))
    assert counting.count_tokens(documents.limit(0), vocabulary(None, NAME), chunk=chunk).collect() == []
