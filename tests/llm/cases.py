"""Small document tables with awkward rows, made up for the tests."""

import random

SCHEMA = "doc_id long, text string, tid string, start int"
VOCABULARY = [f"{a}{b}" for a in ("bar", "lem", "tor", "win", "sal", "ped") for b in ("an", "ed", "ing", "o", "us")]


def prose(seed: int, words: int) -> str:
    draw = random.Random(seed)
    return " ".join(draw.choice(VOCABULARY) for _ in range(words))


def odd_rows() -> list[tuple]:
    """NULL and empty texts, repeated rows, a NULL id, a long text, and columns whose names clash."""
    return [
        (1, None, "x", 1), (2, "", None, None), (3, "one", "x", 1), (4, prose(4, 60), "x", 1), (4, prose(4, 60), "x", 1),
        (None, prose(5, 40), None, 2), (6, prose(6, 30_000), "y", 3), (7, "   \n\t ", "y", 3), (8, "é" * 5000, "z", 4),
    ]
