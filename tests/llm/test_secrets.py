import random

from salesmart.llm.credentials import BEGIN, OUTSIDE, Tagger, fit, pattern_spans, windows

WORDS = "the of and river stone light over under carries window morning letter seven paper road".split()

# Made up for this test; none of them opens anything, and no pattern matches them.
UNKNOWN_SECRETS = [
    ("passphrase: {}", "Xk3vQ9tLw2Zp"), ("pwd={}", "Zt7Lq2vB9xW4"), ("use {} for it", "ghp_16C7e42F292c6912E7710c838347Ae178B4a"),
    ('credential "{}" was here', "9fK2mQ7xR4tY1"), ("private_key = {} and", "8Gh2kL0pQ5sD7fJ3"), ("login root / pass {}", "7Yt5Re3Wq1Zx9"),
]
CLEAN = [
    "On 12 May 2023 the shop sold 1200 units for $45.50 each.", 'color = "red" and size = 10; version: 1.2.3', "name: McDonald, time: 12:30",
    "see user7.example.com", "the token was given to the secret agent", "", "   ",
]


def prose(rng: random.Random, n: int) -> str:
    return " ".join(rng.choice(WORDS) if rng.random() < 0.95 else str(rng.randrange(5000)) for _ in range(n))


def trained() -> Tagger:
    """Learns from made-up texts, of which some hold a key that the patterns find."""
    rng = random.Random(5)
    texts = [prose(rng, 120) for _ in range(300)]
    texts += [f'{prose(rng, 60)} token = "{rng.getrandbits(160):040x}" {prose(rng, 60)}' for _ in range(60)]
    return Tagger(fit([w for t in texts for w in windows(t, 2)]))


def test_finds_secrets_that_no_pattern_matches_and_leaves_clean_text_alone():
    tagger, rng = trained(), random.Random(6)
    found = 0
    for form, secret in UNKNOWN_SECRETS:
        text = f"{prose(rng, 30)} {form.format(secret)} {prose(rng, 30)}"
        assert not pattern_spans(text)
        found += [text[a:b] for a, b in tagger.spans(text)] == [secret]
    assert found >= 5
    assert [t for t in CLEAN + [prose(rng, 500) for _ in range(50)] if tagger.spans(t)] == []


def test_lessons_fit_their_tags():
    text = 'one two token = "0123456789abcdef0123456789abcdef" three'  # made up
    lessons = list(windows(text, 1))
    assert all(len(tokens) == len(tags) <= 25 for tokens, tags, _ in lessons)
    for tokens, tags, _ in lessons:
        assert [t for t, tag in zip(tokens, tags) if tag == BEGIN] == [t for t in tokens if t.startswith("0123456789abcdef")]
    assert any(set(tags) == {OUTSIDE} for _, tags, _ in lessons)
    assert list(windows("", 2)) == []
