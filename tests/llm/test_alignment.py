"""Alignment of two vocabularies against comparing every two tokens in Python."""

from collections import Counter
from hashlib import sha256

import numpy as np
import pyarrow as pa
import pytest
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from salesmart.llm import alignment
from salesmart.llm.tables import vocabulary
from tests.llm.cases import SCHEMA, odd_rows, prose


def brute_force(texts: list[str | None]) -> list[tuple]:
    first = Tokenizer.from_file(vocabulary(None, "byte_bpe_50k.json"))
    first.encode_special_tokens = True
    second = SentencePieceProcessor(model_file=vocabulary(None, "piece_bpe_32k.model"))
    printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
    letters = {chr(b): b for b in printable} | {chr(256 + i): b for i, b in enumerate(b for b in range(256) if b not in printable)}

    def spans(tokens: list[tuple[int, bytes]]) -> list[tuple[int, int, int]]:
        at, found = 0, []
        for i, token in tokens:
            found.append((i, at, at + len(token)))
            at += len(token)
        return found

    aligned, counts = [], Counter()
    for text in texts:
        a = [(i, bytes(letters[c] for c in first.id_to_token(i))) for i in first.encode(f" {text}", add_special_tokens=False).ids] if text else []
        b = [(i, second.id_to_piece(i)) for i in second.encode(text)] if text else []
        b = [(i, bytes([int(p[3:5], 16)]) if p.startswith("<0x") and len(p) == 6 else p.replace("▁", " ").encode()) for i, p in b]
        if not text or any(b"".join(t for _, t in side) != f" {text}".encode() for side in (a, b)):
            aligned.append(None)
            continue
        a, b = spans(a), spans(b)
        links = [(i, j) for i, s, e in a for j, t, f in b if s < f and t < e]
        counts.update(links)
        groups, cuts = [], sorted({e for *_, e in a} & {e for *_, e in b})
        for start, end in zip([0, *cuts], cuts):
            groups.append("|".join(",".join(str(i) for i, _, e in side if start < e <= end) for side in (a, b)))
        aligned.append((len(a), len(b), links, groups))
    highest = Counter()
    for (_, j), n in counts.items():
        highest[j] = max(highest[j], n)
    rows = []
    for one in aligned:
        if one is None:
            rows.append((0, 0, 0, 0, 0, 0, ""))
            continue
        n_a, n_b, links, groups = one
        best, total = sum(counts[p] == highest[p[1]] for p in links), sum(counts[p] for p in links)
        rows.append((n_a, n_b, len(groups), len(links), best, total, sha256(";".join(groups).encode()).hexdigest()))
    return rows


@pytest.mark.parametrize("block", [alignment.BLOCK, 50])
def test_alignment_equals_comparing_every_two_tokens(spark, block):
    texts = [
        prose(1, 60), prose(1, 60), "Straße, naïve café — 東京 😀!", " two  spaces and\ttabs\n\n", "▁ a piece's own space", "<|endoftext|> and </s> are plain",
        "1234567 don't we'll", "", None, "a", " ", "x \n  y\n z\t\t w \u00a0 v\u00a0 \x1c u ", "\u0000\u0001", "ﬁ é", prose(2, 40), prose(1, 60),
    ]
    documents = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = alignment.align_documents(documents, vocabulary(None, "byte_bpe_50k.json"), vocabulary(None, "piece_bpe_32k.model"), block).orderBy("doc_id").collect()
    assert [tuple(row)[1:] for row in got] == brute_force(texts)


def test_alignment_of_odd_rows(spark):
    paths = vocabulary(None, "byte_bpe_50k.json"), vocabulary(None, "piece_bpe_32k.model")
    documents = spark.createDataFrame([*odd_rows(), (2**60 + 1, "large id", None, None)], SCHEMA)
    got = alignment.align_documents(documents, *paths).collect()
    assert sorted(map(str, (r.doc_id for r in got))) == sorted(map(str, (r.doc_id for r in documents.collect())))
    assert {r.doc_id for r in got if not r.n_a} == {1, 2}
    assert alignment.align_documents(documents.limit(0), *paths).collect() == []


def test_links_are_read_in_small_slices(monkeypatch):
    monkeypatch.setattr(alignment, "LINKS", 10)
    given = [np.arange(n, dtype="<i8") + 2**40 for n in (3, 4, 25, 1, 2, 9, 9)]
    batch = pa.record_batch({"key": pa.array(range(8)), "links": pa.array([b"12345678", *(one.tobytes() for one in given)], pa.binary())}).slice(1)
    slices = [*alignment.link_slices(batch)]
    assert [key for part, *_ in slices for key in part["key"].to_pylist()] == [*range(1, 8)]
    assert [n for *_, sizes in slices for n in sizes] == [len(one) for one in given]
    assert (np.concatenate([links for _, links, _ in slices]) == np.concatenate(given)).all()
    assert all(len(links) - sizes[-1] < 10 for _, links, sizes in slices)
