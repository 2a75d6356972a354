"""Quality, privacy, credentials, packing, token files, archives and chat repair."""

import gzip
from collections import Counter
from itertools import product
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from salesmart.llm import chat, credentials, packing, privacy, quality, warc, wavelet
from salesmart.llm.tables import read_table, vocabulary
from tests.conftest import data_dir
from tests.llm.cases import SCHEMA, odd_rows, prose

CONTACT = "barista.07@mail.example.com"  # made-up personal data and credentials, here and below


def test_quality_is_learned_for_held_out_documents(spark):
    folder = data_dir("sf0.01")
    scored = quality.document_quality(spark, folder).join(read_table(spark, folder, "labels"), "doc_id").where("held_out").toPandas()
    assert ((scored.score >= 0.5) == (scored.quality == 1)).mean() > 0.95


def test_quality_scores_are_worked_out_in_slices(monkeypatch):
    weights = np.linspace(-1, 1, 1 << 8, dtype=np.float32)
    model = quality.QualityModel(weights, 0.1, 8)
    documents = [np.arange(n, dtype=np.int64) * 977 for n in (3, 0, 40, 1, 1, 1, 0, 9, 2)]
    alone = [model.scores([d])[0] for d in documents]
    sizes, slots = [], quality.ngram_slots
    monkeypatch.setattr(quality, "TOKENS_PER_SLICE", 10)
    monkeypatch.setattr(quality, "ngram_slots", lambda h, *rest: (sizes.append(len(h)), slots(h, *rest))[1])
    assert np.allclose(model.scores(documents), alone)
    assert sum(sizes) == 57 and sorted(sizes)[-2] <= 20  # only a long text makes a long slice


def test_quality_of_odd_rows(spark):
    documents, labels = spark.createDataFrame(odd_rows(), SCHEMA), spark.createDataFrame([], "doc_id long, quality int")
    assert quality.good_documents(documents, labels).count() == len(odd_rows())  # nothing learned: every score is one half
    assert quality.good_documents(documents.limit(0), labels).columns == documents.columns


def test_personal_data_is_replaced_and_the_rest_kept(spark):
    rows = [
        *odd_rows(), (30, f"write to {CONTACT}, or +1 (555) 010-9999.", "k", 0), (31, "card 4111 1111 1111 1111 at 10.0.0.255 not 10.0.0.256", "k", 0),
        (32, "4111 1111 1111 1112 and 1.2.3", "k", 0),
    ]
    clean = privacy.sanitise(spark.createDataFrame(rows, SCHEMA))
    texts = {r.doc_id: r.text for r in clean.collect()}
    assert clean.columns == ["doc_id", "text", "tid", "start"] and clean.count() == len(rows)
    assert texts[30] == "write to [email], or [phone]." and texts[31] == "card [card] at [ip] not 10.0.0.256" and texts[32] == rows[-1][1]
    assert texts[1] is None and texts[6] == prose(6, 30_000)


def test_terms_that_only_stand_beside_a_value_are_disclosing(spark):
    rows = [(i, f"{prose(i, 20)} ask Quillon {CONTACT} now {prose(50 + i, 20)}") for i in range(5)] + [(i, f"{prose(i, 40)} now") for i in range(10, 60)]
    found = {r.doc_id: r for r in privacy.sensitive_spans(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert all("quillon" in {s.value for s in found[i].revealing} for i in range(5))
    assert all("now" not in {s.value for s in found[i].revealing} for i in range(5)) and not found[10].revealing


def test_a_name_reveals_values_that_occur_once(spark):
    # Made-up addresses, each in one text; the name stands far from them, twice, and at the end.
    rows = [(i, f"Quillon {prose(i, 40)} barista.{i}@mail.example.com {prose(50 + i, 40)} quillon") for i in range(6)]
    rows += [(i, prose(i, 40)) for i in range(10, 100)]
    documents = spark.createDataFrame(rows, "doc_id long, text string")
    found = {r.doc_id: r for r in privacy.sensitive_spans(documents).collect()}
    assert all([rows[i][1][s.start : s.end] for s in found[i].revealing] == ["Quillon", "quillon"] for i in range(6))
    assert not any("quillon" in r.text.lower() for r in privacy.sanitise(documents).collect())


def test_credentials_by_pattern_and_by_surroundings(spark):
    rows = [(i, f"{prose(i, 30)} password={i:02d}ab34cd56ef78ab90cd12ef {prose(i + 1, 30)} on page {i}") for i in range(60)]
    documents = spark.createDataFrame([*rows, (100, 'so credential = "77aa88bb99cc00dd11ee22ff" it was', ), (101, None)], "doc_id long, text string")
    got = {r.doc_id: r.found for r in credentials.find_secrets(documents, credentials.learn_secrets(documents)).collect()}
    assert {s.kind for i in range(60) for s in got[i]} == {"assign", "hex"} and got[101] == []
    model = credentials.learn_secrets(documents)
    assert credentials.Tagger(model).spans("plain words on page 12") == []
    assert credentials.learn_secrets(documents.limit(0)) is None


def test_rare_plain_passwords_are_learned(spark):
    # Made-up passwords in 3 of 400 texts, of which only 4 are sampled.
    rows = [(i, f"{prose(i, 30)} {'Password: correct-horse' if i % 150 == 11 else 'on page'} {prose(i + 1, 30)}") for i in range(400)]
    assert credentials.learn_secrets(spark.createDataFrame(rows, "doc_id long, text string"), sample=2) is not None


def test_decoding_equals_all_tag_sequences():
    draw = np.random.default_rng(3)
    change = np.array([[0.5, -0.4, -1e9], [-0.5, -0.2, 0.3], [0.1, 0.2, 0.4]])
    for _ in range(30):
        scores = draw.normal(size=(6, 3)) * 3 + (draw.random((6, 1)) < 0.5) * [[12, 0, 0]]
        best = max(product(range(3), repeat=6), key=lambda t: sum(scores[range(6), t]) + sum(change[a, b] for a, b in zip((0, *t), (*t, 0))))
        assert tuple(credentials.decode(scores, change)) == best


def test_packing_places_each_piece_once(spark):
    documents = spark.createDataFrame(odd_rows(), SCHEMA)
    placed = packing.pack_documents(documents, vocabulary(None, "byte_bpe_50k.json"), 256).toPandas()
    assert (placed.groupby("sequence_id")["length"].sum() <= 256).all()
    ordered = placed.sort_values(["sequence_id", "offset"])
    assert (ordered.groupby("sequence_id")["length"].cumsum() - ordered["length"] == ordered["offset"]).all()
    exact = Tokenizer.from_file(vocabulary(None, "byte_bpe_50k.json"))
    assert placed["length"].sum() == sum(len(exact.encode(t or "").ids) + 1 for _, t, *_ in odd_rows())
    assert packing.pack_documents(documents.limit(0), vocabulary(None, "byte_bpe_50k.json")).count() == 0


@pytest.mark.parametrize("seed", range(5))
def test_exchanges_never_add_bins(seed):
    sizes = np.random.default_rng(seed).integers(300, 1100, 150).tolist()
    start = packing.best_fit(sizes, 2048)
    bins = packing.improve([list(b) for b in start], sizes, 2048)
    assert sorted(i for b in bins for i in b) == list(range(150)) and max(sum(sizes[i] for i in b) for b in bins) <= 2048
    assert len(bins) <= len(start)


def test_wavelet_matrix_answers_like_the_sequence():
    ids = np.random.default_rng(1).integers(0, 40, 3001) * 1000
    matrix = wavelet.WaveletMatrix.build(ids)
    assert (matrix.ids() == ids).all() and [matrix.access(i) for i in range(0, 3001, 97)] == ids[::97].tolist()
    assert matrix.count(7000, 100, 2000) == (ids[100:2000] == 7000).sum() and matrix.occurrences(7000) == np.flatnonzero(ids == 7000).tolist()


def test_token_files_round_trip(spark, tmp_path):
    path, exact = vocabulary(None, "word_bpe_49k.json"), Tokenizer.from_file(vocabulary(None, "word_bpe_49k.json"))
    wavelet.write_tokens(spark.createDataFrame(odd_rows(), SCHEMA), path, f"{tmp_path}/tokens", shard=500)
    got = sorted(wavelet.read_tokens(spark, f"{tmp_path}/tokens").collect(), key=lambda r: r.start)
    want = sorted(odd_rows(), key=lambda r: (r[0] is not None, r[0] or 0))
    assert [np.frombuffer(bytes(r.ids), "<u4").tolist() for r in got] == [[*exact.encode(t or "", add_special_tokens=False).ids, 1] for _, t, *_ in want]
    assert [r.start for r in got] == np.cumsum([0, *(r.n_tokens for r in got)])[:-1].tolist()


def test_words_are_encoded_like_whole_texts():
    path = vocabulary(None, "word_bpe_49k.json")
    exact, encoder = Tokenizer.from_file(path), wavelet.WordEncoder(path, remembered=50)
    parts = ["a", "B", "é", "É", "\u0301", "'s", "'", " ", "\n", "\x1c", "\x85", "\xa0", ".", ",", "(", "1", "İ", "Σ", "中", "ª", "😀", "<|endoftext|>", "\r\n"]
    texts = [None, "", *("".join(t) for t in product(parts, repeat=3))]
    for start in range(0, len(texts), 3000):
        some = pa.array(texts).slice(start, 3000)
        ids, sizes = encoder.encode(some)
        want = [exact.encode(t or "", add_special_tokens=False).ids for t in some.to_pylist()]
        assert sizes.tolist() == [len(w) for w in want]
        assert ids.tolist() == [i for w in want for i in w]


def test_words_of_plain_letters_need_no_normalising(monkeypatch):
    path = vocabulary(None, "word_bpe_49k.json")
    exact, encoder, others = Tokenizer.from_file(path), wavelet.WordEncoder(path), []
    learn = encoder._learn
    monkeypatch.setattr(encoder, "_learn", lambda words: (others.extend(words), learn(words)))
    text = "Straße naïvement ÿþð " + " ".join(a + b + a for a, b in product(encoder.LETTERS, repeat=2)) + " œuvre Ünder don't µm 12"
    assert encoder.encode(pa.array([text]))[0].tolist() == exact.encode(text, add_special_tokens=False).ids
    assert "œuvre" in others and not {"straße", "naïvement", "ÿþð"} & {*others}


@pytest.mark.parametrize("text", ["a<|endoftext|>b", "<|endoftext|>", " x <|endoftext|>\n<|endoftext|> y", "<|ENDOFTEXT|>", "<|endoftext"])
def test_special_tokens_in_a_text_have_one_id(text):
    path = vocabulary(None, "byte_bpe_50k.json")
    assert packing.byte_encoder(path)(text) == Tokenizer.from_file(path).encode(text, add_special_tokens=False).ids


def test_archive_records_refer_to_their_response(spark, tmp_path):
    page = "<html><head><title>T</title></head><body><p>A &amp; B<br>C<script>x<y</script></p><!-- no --></body>"
    responses = [("<urn:r:1>", "http://a.example/", "2024-01-01T00:00:00Z", "HTTP/1.1 200 OK\r\nServer: s\r\n", page), (None, None, None, None, None)]
    records = warc.derive_records(spark.createDataFrame(responses, "record_id string, target_uri string, date string, headers string, payload string"))
    conversion, metadata = [r for r in records.collect() if r.refers_to == "<urn:r:1>"]
    assert conversion.content == "A & B\nC" and conversion.block_digest == warc.digest(b"A & B\nC")
    assert f"conversion: {conversion.record_id}" in metadata.content and "source-server: s" in metadata.content and warc.digest(page.encode()) in metadata.content
    warc.write_archive(records, f"{tmp_path}/archive")
    written = b"".join(gzip.decompress(p.read_bytes()) for p in Path(f"{tmp_path}/archive").glob("*.gz"))
    assert written.count(b"WARC/1.1\r\n") == 4 and written.endswith(b"\r\n\r\n")


@pytest.mark.parametrize("head", [
    "<head><title>T</title><body>", "<head><title>T</title>", "<head><meta charset=x><script>'<p>no'</script><!-- <p>no -->", "<head><title>T<body>", "<head>",
    "<head><title>a <b> c</title><style>p {}</style></head><body>", "<HEAD>\n<link rel=x></HEAD >",
])
def test_a_head_ends_where_the_body_begins(head):
    assert warc.plain_text(f"<html>{head}<p>text</p><header>more</header></body></html>") == "text\nmore"


def cheapest(roles: tuple) -> float:
    """Least cost over all ways through the automaton."""
    costs = {chat.START: 0.0}
    for role in roles:
        table = chat.STEPS[role if role in chat.ROLES else None][0]
        costs = {b: min(c + table[a, b] for a, c in costs.items()) for b in range(4)}
    return min(costs.values())


def test_repaired_chats_are_legal_and_cheap_in_any_chunks(spark):
    some = ("user", "assistant", "system", None)  # made-up conversations with wrong speakers
    chats = [*product(some, repeat=3), ("user",) * 9, ("assistant", "assistant", "user", "system", "user", "x")]
    rows = [(i, t, role, f"t{t}") for i, roles in enumerate(chats) for t, role in enumerate(roles)]
    table = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")
    for chunk in (2, 4096):
        found = chat.repair(table, chunk).toPandas().sort_values(["conv_id", "turn"])
        for conv, turns in found.groupby("conv_id"):
            final = [r for t in turns.itertuples() for r in ([t.inserted] if t.inserted else []) + ([t.new_role] if t.action != "merge" else [])]
            state = chat.START
            for role in final:
                assert chat.ROLES.index(role) + 1 in chat.NEXT[state]
                state = chat.ROLES.index(role) + 1
            price = Counter(turns.action)
            assert price["merge"] * chat.MERGE + price["insert"] * chat.INSERT <= cheapest(chats[conv]) + 1e-9
            assert all(f"t{i}" in "".join(turns.rendered) for i in range(len(turns)))
    assert chat.repair(table.limit(0)).count() == 0
