"""Phrase mining against counting every phrase in Python."""

import random
import re
from collections import Counter

from salesmart.llm import phrases
from tests.llm.cases import SCHEMA, odd_rows


def brute_force(rows: list[tuple], least: int, top: int) -> list[tuple]:
    counts, sizes = Counter(), Counter()
    for lang, text in rows:
        lang, text = "und" if lang is None else lang, "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or "")
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", text):
            words = re.findall(r"[^\x20\x09]+", piece)
            sizes[lang] += len(words)
            counts.update((lang, tuple(words[i : i + k])) for k in range(1, 6) for i in range(len(words) - k + 1))
    longer = Counter()
    for (lang, words), a in counts.items():
        for part in (words[1:], words[:-1]):
            longer[lang, part] = max(longer[lang, part], a)
    found = []
    for (lang, words), a in counts.items():
        if len(words) > 1 and a >= least and longer[lang, words] < a:
            n = sizes[lang]
            score, k = min((1000 * a * n // (counts[lang, words[:k]] * counts[lang, words[k:]]), k) for k in range(1, len(words)))
            found.append((lang, " ".join(words), a, counts[lang, words[:k]], counts[lang, words[k:]], n, score))
    ranked = []
    for lang in sizes:
        own = sorted((f for f in found if f[0] == lang), key=lambda f: (-f[6], -f[2], f[1].encode()))[:top]
        ranked += [(lang, rank, *f[1:]) for rank, f in enumerate(own, 1)]
    return sorted(ranked)


def rows(seed: int) -> list[tuple]:
    draw = random.Random(seed)
    words = ["New", "york", "city", "hall", "é", "Österreich", "the", "a", "of", "x"]
    weights = [9, 8, 7, 3, 2, 2, 9, 9, 5, 1]
    made = []
    for _ in range(300):
        text = "".join(draw.choices(words, weights)[0] + draw.choice([" ", " ", "  ", "\t", ", ", ".\n", " "]) for _ in range(draw.randrange(60)))
        made.append((draw.choice(["en", "de", None, ""]), draw.choice([text, text, f"in the city of New York {text}", "the " * 30, "", None])))
    return made


def test_phrases_equal_counting_every_phrase(spark, monkeypatch):
    given = rows(1)
    documents = spark.createDataFrame(given, "lang string, text string")
    assert sorted(map(tuple, phrases.collocations(documents, least=20, top=25).collect())) == brute_force(given, 20, 25)
    monkeypatch.setattr(phrases, "SLICE", 500)  # many small slices, and stripes added up early
    monkeypatch.setattr(phrases, "HELD", 3)
    assert sorted(map(tuple, phrases.collocations(documents, least=5, top=2000).collect())) == brute_force(given, 5, 2000)


def test_phrases_of_odd_rows(spark):
    given = [(*row, None if i % 2 else "en") for i, row in enumerate(odd_rows())]
    documents = spark.createDataFrame(given, f"{SCHEMA}, lang string")
    assert sorted(map(tuple, phrases.collocations(documents, least=12).collect())) == brute_force([(row[4], row[1]) for row in given], 12, 2000)
    assert phrases.collocations(documents.limit(0)).collect() == []
