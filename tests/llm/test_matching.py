"""Near duplicates, benchmark passages and fingerprints against brute force."""

import hashlib
import re

import numpy as np
import pytest
from pyspark.sql import functions as F

from salesmart.llm import decontaminate, fingerprint, similar
from salesmart.llm.components import components
from tests.llm.cases import SCHEMA, odd_rows, prose


def test_components_join_chains_and_ignore_loops(spark):
    links = [(i, i + 1) for i in range(1, 20)] + [(30, 31), (31, 30), (40, 40), (None, 3)]
    found = {tuple(r) for r in components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert found == {(i, 1) for i in range(1, 21)} | {(30, 30), (31, 30)}
    assert components(spark.createDataFrame([], "a long, b long")).count() == 0


def grams(text: str) -> set:
    words = re.findall(r"[^\W_]+", (text or "").lower())
    size = min(5, len(words))
    return {tuple(words[i : i + size]) for i in range(len(words) - size + 1)} if words else set()


def test_near_duplicates_equal_all_pairs(spark):
    rows = odd_rows()
    for group in range(6):
        words = prose(100 + group, 120).split()
        for copy in range(12):
            changed = list(words)
            changed[copy * 7 % 120] = f"changed{copy}"
            changed[copy * (group + 1) % 120] = f"other{copy % 3}"
            rows.append((1000 + 20 * group + copy, " ".join(changed), "c", copy))
    got = similar.near_duplicates(spark.createDataFrame(rows, SCHEMA)).collect()
    texts = list({text or "" for _, text, *_ in rows})
    sets = [grams(text) for text in texts]
    links = {
        text: sum(bool(a and b) and i != j and len(a & b) >= 0.8 * len(a | b) for j, b in enumerate(sets)) for i, (text, a) in enumerate(zip(texts, sets))
    }
    assert len(got) == len(rows)
    by_digest = {hashlib.md5(text.encode()).digest(): n for text, n in links.items()}
    assert all(row.n_links == by_digest[bytes(row.tid)] for row in got)
    assert sum(links.values()) > 100
    assert {row.class_id for row in got if row.doc_id == 4} == {4}


def test_keep_one_keeps_columns_and_one_of_each_class(spark):
    rows = [*odd_rows(), (50, prose(4, 60), "late copy", 0)]
    kept = similar.keep_one(spark.createDataFrame(rows, SCHEMA))
    assert kept.columns == ["doc_id", "text", "tid", "start"]
    assert sorted(r.doc_id or 0 for r in kept.collect()) == [0, 1, 3, 4, 6, 7, 8]
    assert similar.keep_one(spark.createDataFrame([], SCHEMA)).count() == 0


def test_posterior_pruning_spares_similar_pairs():
    needed = similar.matches_needed(0.8, 1e-6, [25, 50, 125])
    assert needed == sorted(needed) and 0 < needed[0] < 20 and needed[-1] < 100
    draw = np.random.default_rng(5)
    left = draw.integers(0, 2**31, (40, 125))
    right = np.where(draw.random((40, 125)) < 0.85, left, 0)
    a, b = similar.surviving_pairs(left, right, similar.matches_needed(0.8, 1e-6, [25, 50, 75, 100, 125]), 25)
    assert list(a) == list(b) == list(range(40))


def brute_hits(text: str, items: dict) -> tuple[int, list[str]]:
    def split(t):
        return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (t or "").translate(str.maketrans(decontaminate.UPPER, decontaminate.LOWER)))

    words, hit, found = split(text), set(), set()
    for item, item_text in items.items():
        other = split(item_text)
        size = min(10, len(other))
        for i in range(len(other) - size + 1 if other else 0):
            for j in range(len(words) - size + 1):
                if words[j : j + size] == other[i : i + size]:
                    hit |= set(range(j, j + size))
                    found.add(str(item))
    return len(hit), sorted(found)


def test_contamination_equals_brute_force(spark):
    items = {1: prose(1, 30), 2: "Only THREE words", 3: "", 4: None, 5: "solo", 11: prose(11, 10)}
    rows = [
        *[row for row in odd_rows() if row[0] != 6], (20, f"x {prose(1, 30)[20:]} y", "", 0), (21, "so only three, WORDS only three words", "", 0),
        (22, f"{prose(11, 10)} {prose(11, 10)}", "", 0), (23, "a solo b", "", 0), (24, prose(1, 9), "", 0),
    ]
    table = spark.createDataFrame([*items.items(), (1, items[1])], "item_id long, text string")
    got = decontaminate.contamination(spark.createDataFrame(rows, SCHEMA), table).collect()
    assert sorted((r.doc_id or 0, r.n_hit, tuple(r["items"])) for r in got) == sorted((d or 0, *map(lambda x: tuple(x) if isinstance(x, list) else x, brute_hits(t, items))) for d, t, *_ in rows)
    clean = decontaminate.without_benchmark(spark.createDataFrame(rows, SCHEMA), table)
    assert clean.columns == ["doc_id", "text", "tid", "start"] and {20, 21, 22, 23} & {r.doc_id for r in clean.collect()} == {23}  # one common word is no leak
    assert decontaminate.contamination(spark.createDataFrame([], SCHEMA), table).count() == 0
    near = decontaminate.proximity_matches(spark.createDataFrame([(1, "words so three only")], "doc_id long, text string"), table)
    assert [r.item_id for r in near.collect()] == [2]


def test_proximity_matches_need_the_words_of_one_window(spark):
    passage = [f"w{i}" for i in range(30)]
    part = passage[8:18]
    texts = {
        1: part, 2: [*part[:5], "inserted", *part[5:]], 3: part[::-1], 4: part[:9], 5: [*part[:5], *["far"] * 40, *part[5:]],
        6: [*passage[:5], *passage[20:25]], 7: passage,
    }
    documents = spark.createDataFrame([(i, " ".join(words)) for i, words in texts.items()], "doc_id long, text string")
    found = decontaminate.contamination(documents, spark.createDataFrame([(1, " ".join(passage))], "item_id long, text string")).collect()
    assert {r.doc_id for r in found if r.near_items == ["1"]} == {1, 2, 3, 7} and {r.doc_id for r in found if r["items"] == ["1"]} == {1, 7}


@pytest.mark.parametrize("text", ["a b c d e f g h i j k", "x x x x x x x x x x", "one two", "", "  "])
def test_marks_follow_the_winnowing_rule(spark, text):
    row = spark.createDataFrame([(text,)], "text string").select(fingerprint.marks(F.col("text")).alias("m")).select("m", fingerprint.positions(F.col("m")).alias("p")).first()
    words = text.split()
    hashes = [m >> fingerprint.POSITION_BITS for m in row.m]
    assert len(set(zip(hashes, row.p))) == len(row.m) and (bool(row.m) == bool(words))
    if text.startswith("x"):  # all hashes tie: the rightmost of each window of four
        assert row.p == [3, 4, 5, 6]


def test_shared_runs_share_a_mark(spark):
    shared = prose(9, fingerprint.GRAM + fingerprint.WINDOW - 1)
    rows = [(i, f"{prose(20 + i, 15 + i)} {shared} {prose(40 + i, 9)}") for i in range(10)]
    marks = spark.createDataFrame(rows, "doc_id long, text string").select(fingerprint.hashes(fingerprint.marks(F.col("text"))).alias("h")).collect()
    assert set.intersection(*[set(r.h) for r in marks])


def test_edit_takes_the_start_of_the_next_lower_id(spark):
    rows = [(10, "abcdefghi"), (7, "12"), (3, "")]
    got = {r.doc_id: r for r in fingerprint.edited_fingerprints(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    want = {10: "abcdef12", 7: "12", 3: ""}
    assert {d: r.edited_sha256 for d, r in got.items()} == {d: hashlib.sha256(t.encode()).hexdigest() for d, t in want.items()}
    assert got[7].near_edited == 1 and got[10].near_next == 0


def test_every_row_is_fingerprinted_once(spark):
    rows = [*odd_rows(), (4, "another text of the same id", "x", 1)]
    got = fingerprint.edited_fingerprints(spark.createDataFrame(rows, SCHEMA)).collect()
    assert sorted((r.doc_id or 0, r.n_chars) for r in got) == sorted((d or 0, len(t or "")) for d, t, *_ in rows)
    alone = next(r for r in got if r.doc_id is None)
    kept = len(prose(5, 40)) - len(prose(5, 40)) // 3
    assert alone.near_next is None and alone.edited_sha256 == hashlib.sha256(prose(5, 40)[:kept].encode()).hexdigest()
    lower = min(r.edited_sha256 for r in got if r.doc_id == 6)
    assert lower == hashlib.sha256((prose(6, 30_000)[: -(len(prose(6, 30_000)) // 3)] + given_text(spark, rows, 4)).encode()).hexdigest()


def given_text(spark, rows: list[tuple], doc_id: int) -> str:
    """The text that stands for an id: the one with the least hash."""
    return spark.createDataFrame(rows, SCHEMA).where(F.col("doc_id") == doc_id).orderBy(F.xxhash64("text")).first().text
