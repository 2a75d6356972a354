r"""Find credentials in text: fixed patterns, and a sequence model for what they miss.

A linear-chain conditional random field tags each token as the beginning of a secret, inside
one, or outside. It looks at the shape of the token, at the shapes and words up to two
tokens away, and at how much of the whole text has digits. It learns from the tokens that the
patterns find in a bounded sample of the corpus. So that it does not just repeat the patterns,
some of its lessons move a secret into ordinary surroundings, or put something harmless in its
place. A random-looking token then counts wherever it stands. Viterbi
decoding gives the best tag sequence.
"""

from __future__ import annotations

import re
import zlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from salesmart.llm.tables import keep, map_rows, read_documents

KINDS = ("assign", "access", "hex")
KEYWORDS = ("password", "passwd", "secret", "token", "api_key", "apikey")
ASSIGN = re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.ASCII | re.IGNORECASE)
ACCESS = re.compile(r"AKIA[A-Z0-9]{16,}")
HEX = re.compile(r"[0-9a-f]{24,}")
#: Whether a text has any of the three, for Spark's own search.
ANY = r"""AKIA[A-Z0-9]{16}|[0-9a-f]{24}|(?i:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?[A-Za-z0-9+/_.=-]{6}"""

TOKEN = re.compile(r"\w+(?:[-+/.]\w+)*|[^\w\s]+")
OUTSIDE, BEGIN, INSIDE = range(3)
#: Neighbours a tag looks at, as offsets.
PLACES = (0, -1, -2, 1, 2)
BUCKETS = 1 << 14
#: Buckets of words made of letters, by case and length, and of "no word".
LETTERS = [zlib.crc32(f"letters{n}".encode()) % BUCKETS for n in range(16)]
NO_WORD = zlib.crc32(b"w") % BUCKETS
PROSE = zlib.crc32(b"prose") % BUCKETS
#: Texts with and without pattern matches to learn from, and secrets taken from one text.
SAMPLE, PLAIN = 400, 2000
PER_TEXT = 4
#: Ordinary places of a text that each of its secrets is moved to for learning.
MOVES = 5
REACH = 12


def pattern_spans(text: str) -> list[tuple[int, int, int, int]]:
    """Secrets by pattern, sorted: start, kind (index into ``KINDS``), end, start of the secret itself."""
    spans = [(m.start(), 2, m.end(), m.start()) for m in HEX.finditer(text)]
    if "AKIA" in text:
        spans += [(m.start(), 1, m.end(), m.start()) for m in ACCESS.finditer(text)]
    lower = text.lower()
    if any(word in lower for word in KEYWORDS):
        spans += [(m.start(), 0, m.end(), m.start(2)) for m in ASSIGN.finditer(text) if len(m[2]) >= 6]
    return sorted(spans)


def token_features(token: str) -> tuple[int, int, int]:
    """Buckets of a token's texture, of its exact shape, and of its word; long words only count by shape.

    Texture is how often letters and digits take turns, which is what random strings have in common.
    """
    if token.isalpha():
        case = 0 if token.islower() else 1 if token.isupper() else 2 if token[1:].islower() else 3
        if len(token) > 12:
            return PROSE, LETTERS[case * 4 + 3], NO_WORD
        return PROSE, LETTERS[case * 4 + len(token) // 4], zlib.crc32(b"w" + token.lower().encode()) % BUCKETS
    kinds = re.sub(r"[^\W\d_]+", "a", re.sub(r"\d+", "0", token))
    turns = kinds.count("a0") + kinds.count("0a")
    texture = f"{turns > 2}{'a' in kinds}{'0' in kinds}{len(token) > 7}{bool(set(kinds) - set('a0_'))}"
    # Random strings differ in length and letters, so their texture is all there is to learn.
    shape = texture if turns > 2 else f"{''.join(sorted(set(kinds)))}{turns}{min(len(token), 64) // 8}{token.isupper()}"
    word = "" if len(token) > 12 or "0" in kinds else token.lower()
    return tuple(zlib.crc32(x.encode()) % BUCKETS for x in ("t" + texture, shape, "w" + word))


def text_feature(with_digits: int, tokens: int) -> int:
    """Share of tokens with digits in the whole text, in four steps."""
    return int(np.searchsorted([0.002, 0.02, 0.2], with_digits / max(tokens, 1)))


@dataclass(frozen=True)
class SecretModel:
    """Weights by place, bucket and tag; by text feature and tag; and of tag changes."""

    emit: np.ndarray
    text: np.ndarray
    change: np.ndarray

    def token_scores(self, tokens: list[str]) -> np.ndarray:
        """What each token adds to the tag scores at each place that looks at it."""
        return self.emit[:, np.array([token_features(t) for t in tokens])].sum(axis=2).swapaxes(0, 1)


def viterbi(scores: np.ndarray, change: np.ndarray) -> np.ndarray:
    """Best tags of a sequence that has outside tokens on both sides."""
    best, back = change[OUTSIDE] + scores[0], []
    for row in scores[1:]:
        options = best[:, None] + change
        back.append(options.argmax(axis=0))
        best = options.max(axis=0) + row
    tag = int((best + change[:, OUTSIDE]).argmax())
    tags = [tag]
    for choice in reversed(back):
        tags.append(tag := int(choice[tag]))
    return np.array(tags[::-1])


def decode(scores: np.ndarray, change: np.ndarray) -> np.ndarray:
    """Best tags of a long sequence. Where "outside" leads by more than any change of tags could
    make up, it is certain, so only the stretches between such tokens need the recursion.
    (Setting a tag to outside alters up to three changes of tag, and turns an inside tag after
    it into a beginning.)
    """
    tags = np.zeros(len(scores), np.int8)
    swing = 3 * (change[change > -1e6].max() - change[change > -1e6].min())
    lead = scores[:, OUTSIDE] - scores[:, 1:].max(axis=1)
    lead[:-1] -= np.maximum(scores[1:, INSIDE] - scores[1:, BEGIN], 0)
    open_ = np.flatnonzero(lead <= swing)
    for part in np.split(open_, np.flatnonzero(np.diff(open_) > 1) + 1):
        if len(part):
            tags[part] = viterbi(scores[part], change)
    return tags


def windows(text: str, negative: int, per_text: int = PER_TEXT) -> Iterator[tuple[list[str], list[int], int]]:
    """Training sequences of a text: around its first ``per_text`` secrets, and ``negative`` others of each sort.

    Each secret gives several lessons: as it stands; with a word, numbers or a short name in its
    place, which are no secrets; and moved to ``MOVES`` other places of the text.
    """
    found, tags = list(TOKEN.finditer(text)), []
    secrets, at = sorted((s, e) for _, _, e, s in pattern_spans(text)), 0
    for m in found:
        while at < len(secrets) and secrets[at][1] <= m.start():
            at += 1
        # The patterns also match plain words ("token: yes"), which would teach that words are secrets.
        inside = at < len(secrets) and secrets[at][0] < m.end() and not m[0].isalpha()
        first = inside and (m.start() <= secrets[at][0] or not tags or tags[-1] == OUTSIDE)
        tags.append(BEGIN if first else INSIDE if inside else OUTSIDE)
    tokens = [m[0] for m in found]
    digits = [i for i, t in enumerate(tokens) if any(c.isdigit() for c in t)]
    feature = text_feature(len(digits), len(tokens))
    plain = [i for i in digits if tags[i] == OUTSIDE][:negative]
    for i in [*plain, *range(REACH, len(tokens), max(1, len(tokens) // max(negative, 1)))]:
        a, b = max(0, i - REACH), i + REACH + 1
        yield tokens[a:b], tags[a:b], feature

    ordinary = [t for t, tag in zip(tokens, tags, strict=True) if tag == OUTSIDE]
    words = [t for t in ordinary if t.isalpha()] or ["the"]
    for n, i in enumerate([i for i, tag in enumerate(tags) if tag == BEGIN][:per_text]):
        a, b = max(0, i - REACH), i + REACH + 1
        end = next((j for j in range(i + 1, min(b, len(tags))) if tags[j] != INSIDE), min(b, len(tags)))
        own, marks, rest = tokens[i:end], tags[i:end], b - end
        yield tokens[a:b], tags[a:b], feature
        for harmless in (words[(n + i) % len(words)], str(i), f"{i % 10}.{n}", f"{words[n % len(words)][:3]}{n}"):
            yield [*tokens[a:i], harmless, *tokens[end:b]], [*tags[a:i], OUTSIDE, *tags[end:b]], feature
        for part in range(MOVES):
            place = (i + len(ordinary) * part // MOVES) % max(len(ordinary), 1)
            before, after = ordinary[max(0, place - REACH) : place], ordinary[place : place + rest]
            yield [*before, *own, *after], [*[OUTSIDE] * len(before), *marks, *[OUTSIDE] * len(after)], feature


def fit(sequences: list[tuple[list[str], list[int], int]], rounds: int = 60, rate: float = 0.5, l2: float = 1e-4) -> SecretModel:
    """Maximise the conditional likelihood by gradient steps with per-weight rates (AdaGrad)."""
    width, count = 2 * REACH + 1, len(sequences)
    empty = BUCKETS
    # Sequences hold numbers of distinct tokens, 0 for none, so that features are summed once per token.
    number = {"": 0}
    for tokens, _, _ in sequences:
        for token in tokens:
            number.setdefault(token, len(number))
    features = np.array([token_features(t) if t else (empty,) * 3 for t in number])
    places = np.zeros((count, width + 4), int)
    gold, mask, texts = np.zeros((count, width), int), np.zeros((count, width), bool), np.zeros(count, int)
    for n, (tokens, tags, text) in enumerate(sequences):
        places[n, 2 : 2 + len(tokens)] = [number[t] for t in tokens]
        gold[n, : len(tags)], mask[n, : len(tags)], texts[n] = tags, True, text
    seen = [places[:, 2 + p : 2 + p + width].copy() for p in PLACES]
    emit, by_text, change = np.zeros((len(PLACES), BUCKETS + 1, 3)), np.zeros((4, 3)), np.zeros((3, 3))
    past = [np.full_like(w, 1e-6) for w in (emit, by_text, change)]
    forbidden = np.zeros((3, 3))
    forbidden[OUTSIDE, INSIDE] = -1e9
    one = np.eye(3)
    pairs = np.einsum("nti,ntj->ij", one[gold[:, :-1]] * mask[:, 1:, None], one[gold[:, 1:]])
    for _ in range(rounds):
        scores = sum(emit[p, features].sum(axis=1)[f] for p, f in enumerate(seen)) + by_text[texts][:, None]
        moves = np.exp(change + forbidden)
        local = np.exp(np.clip(scores, -30, 30))
        local[~mask] = 1
        ahead, behind = np.empty_like(local), np.ones_like(local)
        ahead[:, 0] = local[:, 0] / local[:, 0].sum(axis=1, keepdims=True)
        for t in range(1, width):
            step = (ahead[:, t - 1] @ moves) * local[:, t]
            ahead[:, t] = step / step.sum(axis=1, keepdims=True)
        for t in range(width - 2, -1, -1):
            step = (behind[:, t + 1] * local[:, t + 1]) @ moves.T
            behind[:, t] = np.where(mask[:, t + 1, None], step / step.sum(axis=1, keepdims=True), 1)
        share = ahead * behind
        share /= share.sum(axis=2, keepdims=True)
        error = (share - one[gold]) * mask[:, :, None]
        joint = ahead[:, :-1, :, None] * moves * (local[:, 1:] * behind[:, 1:])[:, :, None]
        joint /= joint.sum(axis=(2, 3), keepdims=True)
        slopes = [np.zeros_like(emit), np.zeros_like(by_text), (joint * mask[:, 1:, None, None]).sum(axis=(0, 1)) - pairs]
        for tag in range(3):
            wrong = error[:, :, tag].ravel()
            for p, f in enumerate(seen):
                by_token = np.bincount(f.ravel(), wrong, len(features))
                slopes[0][p, :, tag] = np.bincount(features.ravel(), np.repeat(by_token, 3), BUCKETS + 1)
            slopes[1][:, tag] = np.bincount(texts, error[:, :, tag].sum(axis=1), 4)
        for weight, slope, sum_ in zip((emit, by_text, change), slopes, past, strict=True):
            slope += l2 * count * weight
            sum_ += slope * slope
            weight -= rate * slope / np.sqrt(sum_)
        emit[:, empty] = 0
    return SecretModel(emit.astype(np.float32), by_text.astype(np.float32), (change + forbidden).astype(np.float32))


def learn_secrets(documents: DataFrame, sample: int = SAMPLE, plain: int = PLAIN) -> SecretModel | None:
    """Train on at most ``sample`` texts with pattern matches and ``plain`` without, chosen by a hash
    of the text; copies count once. Without any match there is nothing to learn and no model.
    """
    text = F.coalesce("text", F.lit(""))
    rows = keep(documents.select(F.xxhash64(text).alias("rank"), text.rlike(ANY).alias("likely")).distinct(), "ranks")
    ranks = rows.where("likely").orderBy("rank").limit(sample).union(rows.where("not likely").orderBy("rank").limit(plain)).select("rank")
    texts = documents.select(text.alias("text"), F.xxhash64(text).alias("rank"))
    chosen = texts.join(F.broadcast(ranks), "rank", "left_semi").select("text").distinct().coalesce(1)

    def learn(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        texts = sorted({t for batch in batches for t in batch["text"]})
        sequences = [w for t in texts for w in windows(t, 2)]
        if any(BEGIN in tags for _, tags, _ in sequences):
            model = fit(sequences)
            yield pd.DataFrame({"emit": [model.emit.tobytes()], "text": [model.text.tobytes()], "change": [model.change.tobytes()]})

    found = chosen.mapInPandas(learn, "emit binary, text binary, change binary").first()
    if found is None:
        return None
    emit, by_text, change = (np.frombuffer(bytes(x), np.float32) for x in found)
    return SecretModel(emit.reshape(len(PLACES), -1, 3), by_text.reshape(-1, 3), change.reshape(3, 3))


class Tagger:
    """Applies a model to texts and remembers the scores of tokens it has met."""

    def __init__(self, model: SecretModel, remembered: int = 200_000) -> None:
        self.model, self.remembered = model, remembered
        self.forget()

    def forget(self) -> None:
        self.known: dict[str, int] = {}
        self.scores = np.zeros((1024, len(PLACES), 3), np.float32)
        self.digits = np.zeros(1024, bool)

    def spans(self, text: str) -> list[tuple[int, int]]:
        tokens = TOKEN.findall(text)
        if not tokens:
            return []
        if len(self.known) > self.remembered:
            self.forget()
        known = self.known
        if new := list(set(tokens).difference(known)):
            first, last = len(known), len(known) + len(new)
            known.update(zip(new, range(first, last), strict=True))
            if last > len(self.scores):
                self.scores = np.concatenate([self.scores, np.zeros((last, *self.scores.shape[1:]), np.float32)])
                self.digits = np.concatenate([self.digits, np.zeros(last, bool)])
            self.scores[first:last] = self.model.token_scores(new)
            self.digits[first:last] = [not t.isalpha() and any(map(str.isdigit, t)) for t in new]
        row = np.fromiter(map(known.__getitem__, tokens), np.int64, len(tokens))
        total = self.scores[row, 0] + self.model.text[text_feature(int(self.digits[row].sum()), len(tokens))]
        for p, place in enumerate(PLACES[1:], 1):
            if place < 0:
                total[-place:] += self.scores[row[:place], p]
            else:
                total[:-place] += self.scores[row[place:], p]
        tags = decode(total, self.model.change)
        if not tags.any():
            return []
        spans: list[tuple[int, int]] = []
        for match, tag in zip(TOKEN.finditer(text), tags, strict=True):
            if tag == BEGIN:
                spans.append(match.span())
            elif tag == INSIDE:
                spans[-1] = (spans[-1][0], match.end())
        return spans


def find_secrets(documents: DataFrame, model: SecretModel | None) -> DataFrame:
    """Per row of ``documents``: ``doc_id`` and ``found``, its secrets as ``kind``, ``start``, ``end``.

    Pattern matches always stay; the model adds spans of kind ``tagged`` that overlap none of
    them. NULL text is read as empty and has no secrets.
    """
    shared = documents.sparkSession.sparkContext.broadcast(model)

    def find(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        tagger = Tagger(shared.value) if shared.value else None
        for batch in batches:
            found = []
            for text in batch["text"]:
                text = text or ""
                base = pattern_spans(text)
                added = [(s, 3, e) for s, e in (tagger.spans(text) if tagger else []) if not any(s < b and a < e for a, _, b, _ in base)]
                found.append([{"kind": (*KINDS, "tagged")[k], "start": s, "end": e} for s, k, e in sorted([b[:3] for b in base] + added)])
            yield pd.DataFrame({"doc_id": batch["doc_id"], "found": found})

    schema = StructType([documents.schema["doc_id"], *StructType.fromDDL("found array<struct<kind:string,start:long,end:long>>")])
    return map_rows(documents.select("doc_id", "text"), find, schema)


def document_secrets(spark: SparkSession, folder: str) -> DataFrame:
    """List the credentials in every document, so that they can be revoked and removed."""
    documents = read_documents(spark, folder)
    found = find_secrets(documents, learn_secrets(documents))

    def count(kind: str) -> Column:
        return F.size(F.filter("found", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    def written(spans: Column) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    base = F.filter("found", lambda s: s["kind"] != "tagged")
    return found.select("doc_id", *map(count, KINDS), F.sha2(written(base), 256).alias("base_sha256"), written(F.col("found")).alias("spans"))
