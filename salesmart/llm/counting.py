"""Count tokens with a tokenizer that is compiled to a finite-state transducer.

The tokenizer splits texts into words, writes words as bytes and merges neighbours by rank. The
transducer does all of it one character at a time: its state says what kind of word is open and
how the end of that word is encoded so far, and every transition says how many tokens it adds
(or takes back, where a longer token replaces shorter ones). States and transitions are made when
a text first needs them; equal states are one.

White space always leads back to the first state. What a chunk of a long text does is therefore
short to write down: it ends the word that was open, then adds a fixed number of tokens, then
leaves a word open. Such chunks are read anywhere and joined in order afterwards.
"""

from __future__ import annotations

import json
import re
from collections.abc import Iterable, Iterator
from functools import cache
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from salesmart.llm.tables import read_documents, vocabulary

LIMIT = 2048
#: Characters of a chunk; longer texts are cut.
CHUNK = 65_536
#: States a transducer may have before it starts anew.
STATES = 150_000

#: How the vocabularies that can be compiled split a text, and the endings after an apostrophe in it.
SPLIT = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
ENDINGS = ("s", "t", "re", "ve", "m", "ll", "d")
END = "</w>"

SPACE, LETTER, DIGIT, OTHER = range(4)


class Word(NamedTuple):
    """The end of an open word, as far as later characters can change its encoding.

    ``tail`` is what tokens may still begin in, and ``cuts`` has for every place of it where one may
    begin: the place, the last token before it, and the tokens up to there less those of the whole word.
    """

    tail: str = ""
    cuts: tuple[tuple[int, str | None, int], ...] = ((0, None, 0),)


class State(NamedTuple):
    kind: int = SPACE
    word: Word = Word()
    #: Letters after an apostrophe that may become one of the endings.
    pending: str = ""


class CountingTransducer:
    """Counts the tokens of texts without white space as the ``tokenizers`` library gives them."""

    def __init__(self, path: str) -> None:
        self.library = Tokenizer.from_file(path)
        with open(path, encoding="utf-8") as file:
            content = json.load(file)
        split = content["pre_tokenizer"]["pretokenizers"][0]["pattern"]["Regex"]
        if split != SPLIT or content["model"]["end_of_word_suffix"] != END:
            raise ValueError(f"{path} splits texts in another way than this transducer can")
        self.ranks = {tuple(pair): rank for rank, pair in enumerate(content["model"]["merges"])}
        special = [re.escape(token["content"]) for token in content["added_tokens"]]
        self.special = re.compile("|".join(special) or r"(?!)")
        self.tokens = set(content["model"]["vocab"])
        letters = [token.removesuffix(END) for token in self.tokens]
        self.beginnings = {token[:i] for token in letters for i in range(len(token) + 1)}
        printable = {*range(33, 127), *range(161, 173), *range(174, 256)}
        others = iter(range(256, 512))
        self.letters = [chr(b if b in printable else next(others)) for b in range(256)]
        self.kinds: dict[str, int] = {}
        self.edges: dict[str, tuple[list[tuple[str, float]], list[tuple[str, float]]] | None] = {}
        #: A word that has only an apostrophe, and its tokens so far.
        self.apostrophe = self._read(Word(), "'")
        self._clear()

    def _clear(self) -> None:
        self.states = [State()]
        self.numbers = {State(): 0}
        self.moves: list[dict[str, tuple[int, int]]] = [{}]
        self.ends: list[int | None] = [0]

    def _kind(self, char: str) -> int:
        """Kind of a character, as the library's own splitter treats it."""
        if char not in self.kinds:
            pieces = [len(self.library.pre_tokenizer.pre_tokenize_str(text)) for text in (char, f"a{char}", f"!{char}")]
            self.kinds[char] = SPACE if not pieces[0] else LETTER if pieces[1] == 1 else OTHER if pieces[2] == 1 else DIGIT
        return self.kinds[char]

    def _edges(self, token: str) -> tuple[list[tuple[str, float]], list[tuple[str, float]]] | None:
        """First and last symbol of ``token`` while it is merged, each with the rank that replaces it.

        None if merging the characters of ``token`` gives something else.
        """
        if token not in self.edges:
            symbols = [*token.removesuffix(END)]
            if token.endswith(END):
                symbols[-1] += END
            first, last = [], []
            while len(symbols) > 1:
                rank, i = min((self.ranks.get(pair, np.inf), i) for i, pair in enumerate(zip(symbols, symbols[1:])))
                if rank == np.inf:
                    break
                if i == 0:
                    first.append((symbols[0], rank))
                if i == len(symbols) - 2:
                    last.append((symbols[-1], rank))
                symbols[i : i + 2] = [symbols[i] + symbols[i + 1]]
            self.edges[token] = ([*first, (token, np.inf)], [*last, (token, np.inf)]) if symbols == [token] else None
        return self.edges[token]

    def _fits(self, before: str | None, token: str) -> bool:
        """Whether ``token`` can follow ``before``: no merge across their border comes first.

        An encoding is right if that holds for all neighbours. Of equal merges the left one comes first.
        """
        edges = self._edges(token)
        if edges is None or before is None:
            return edges is not None
        for right, gone in self._edges(before)[1]:
            for left, lost in edges[0]:
                rank = self.ranks.get((right, left))
                if rank is not None and rank < gone and rank <= lost:
                    return False
        return True

    def _last(self, tail: str, word: Word, end: str = "") -> tuple[str, int]:
        """The last token once ``tail`` is read, and the tokens that this adds."""
        for place, before, count in word.cuts:
            token = tail[place:] + end
            if place < len(tail) and token in self.tokens and self._fits(before, token):
                return token, count + 1
        raise ValueError(f"no encoding ends in {tail!r}")

    def _read(self, word: Word, char: str) -> tuple[Word, int]:
        """Add a character to an open word."""
        added = 0
        for byte in char.encode():
            tail = word.tail + self.letters[byte]
            token, more = self._last(tail, word)
            cuts = [(place, before, count - more) for place, before, count in word.cuts if tail[place:] in self.beginnings]
            cuts.append((len(tail), token, 0))
            first = cuts[0][0]
            word = Word(tail[first:], tuple((place - first, before, count) for place, before, count in cuts))
            added += more
        return word, added

    def _close(self, word: Word) -> int:
        return self._last(word.tail, word, END)[1]

    def _whole(self, text: str) -> int:
        word, count = Word(), 0
        for char in text:
            word, added = self._read(word, char)
            count += added
        return count + self._close(word)

    def _end(self, state: State) -> int:
        """Tokens that the end of the text adds: the last symbol of a word is another one than inside it."""
        if state.kind == SPACE:
            return 0
        return self._close(state.word) + (self._whole(state.pending) if state.pending else 0)

    def _step(self, state: State, char: str) -> tuple[State, int]:
        kind = self._kind(char)
        if state.kind == OTHER and state.word == self.apostrophe[0] and kind == LETTER:
            pending = state.pending + char
            if pending in ENDINGS:
                return State(), self._whole(f"'{pending}") - self.apostrophe[1]
            if any(ending.startswith(pending) for ending in ENDINGS):
                return State(OTHER, state.word, pending), 0
        if state.pending:  # it was an apostrophe and the letters of a word after all
            word, added = Word(), self._close(state.word)
            for one in state.pending:
                word, more = self._read(word, one)
                added += more
            after, more = self._step(State(LETTER, word), char)
            return after, added + more
        if kind == state.kind != DIGIT and kind != SPACE:
            word, added = self._read(state.word, char)
            return State(kind, word), added
        closed = self._end(state)
        if kind == SPACE:
            return State(), closed
        word, added = self._read(Word(), char)
        return State(kind, word), closed + added

    def _move(self, number: int, char: str) -> tuple[int, int]:
        """Make a transition."""
        after, added = self._step(self.states[number], char)
        if after not in self.numbers:
            self.numbers[after] = len(self.states)
            self.states.append(after)
            self.moves.append({})
            self.ends.append(None)
        self.moves[number][char] = self.numbers[after], added
        return self.moves[number][char]

    def _count(self, text: str) -> int:
        state, total, moves = 0, 0, self.moves
        for char in text:
            state, added = moves[state].get(char) or self._move(state, char)
            total += added
        if self.ends[state] is None:
            self.ends[state] = self._end(self.states[state])
        return total + self.ends[state]

    def count(self, text: str) -> int:
        """Tokens of ``text``. Special tokens written out in it are one token each."""
        if len(self.states) > STATES:
            self._clear()
        if text.isascii() and "<" not in text:
            return self._count(text.lower())
        parts = self.special.split(text)
        return len(parts) - 1 + sum(self._count(self.library.normalizer.normalize_str(part)) for part in parts if part)

    def count_all(self, runs: pa.Array) -> np.ndarray:
        """Tokens of many texts; equal ones are read once."""
        runs = runs.dictionary_encode()
        counts = np.fromiter(map(self.count, runs.dictionary.to_pylist()), np.int64, len(runs.dictionary))
        return counts[runs.indices.to_numpy()] if len(runs) else np.zeros(0, np.int64)


@cache
def transducer(path: str) -> CountingTransducer:
    return CountingTransducer(path)


class ChunkMap(NamedTuple):
    """What a chunk of text does to the state before it.

    ``head`` goes on with the open word. If the chunk has white space (``tail`` is not None), that word
    ends, ``count`` tokens follow, and ``tail`` is open at the end.
    """

    head: str
    count: int
    tail: str | None


def chunk_maps(texts: pa.Array, counter: CountingTransducer) -> list[ChunkMap]:
    """The maps of ``texts``."""
    split = pc.ascii_split_whitespace(texts)
    ends = np.append(0, pc.list_value_length(split).to_numpy().cumsum())
    runs = split.flatten()
    sums = np.append(0, counter.count_all(runs).cumsum())
    maps = []
    for start, end in zip(ends, ends[1:]):
        head = runs[start].as_py()
        maps.append(ChunkMap(head, 0, None) if end - start == 1 else ChunkMap(head, int(sums[end - 1] - sums[start + 1]), runs[end - 1].as_py()))
    return maps


def join_maps(maps: Iterable[ChunkMap], counter: CountingTransducer) -> ChunkMap:
    """The map of consecutive chunks together. Joining is associative, so any runs of chunks can be joined first."""
    head, count, tail, opened = [], 0, None, []
    for one in maps:
        opened.append(one.head)
        if one.tail is not None:
            if tail is None:
                head, tail = opened, ""
            else:
                count += counter.count("".join(opened))
            count, opened = count + one.count, [one.tail]
    return ChunkMap("".join(opened), 0, None) if tail is None else ChunkMap("".join(head), count, "".join(opened))


def tokens_of(whole: ChunkMap, counter: CountingTransducer) -> int:
    """Tokens of a text with the given map."""
    return counter.count(whole.head) + whole.count + counter.count(whole.tail or "")


def count_tokens(documents: DataFrame, tokenizer_path: str, limit: int = LIMIT, chunk: int = CHUNK) -> DataFrame:
    """``doc_id``, ``n_bytes``, ``n_tokens`` and ``over_limit`` (more than ``limit`` tokens) for every row of ``documents``.

    Counts are those of the ``tokenizers`` library without special tokens at the ends. Texts of
    more than ``chunk`` characters are cut and their chunks dealt to all tasks. NULL text is
    empty and has no tokens; rows with a NULL or repeated ``doc_id`` are kept.
    """
    texts = documents.select("doc_id", F.coalesce("text", F.lit("")).alias("text")).withColumn("n_bytes", F.octet_length("text").cast("long"))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counter = transducer(tokenizer_path)
        for batch in batches:
            split = pc.ascii_split_whitespace(batch["text"])
            ends = np.append(0, pc.list_value_length(split).to_numpy().cumsum())
            sums = np.append(0, counter.count_all(split.flatten()).cumsum())
            yield pa.RecordBatch.from_arrays([batch["doc_id"], batch["n_bytes"], pa.array(sums[ends[1:]] - sums[ends[:-1]])], ["doc_id", "n_bytes", "n_tokens"])

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(len(batch)):
                row, text = batch.slice(i, 1), batch["text"][i].as_py()
                parts = [text[at : at + chunk] for at in range(0, len(text), chunk)]
                same = pa.array(np.zeros(len(parts), np.int64))
                yield pa.RecordBatch.from_arrays([
                    *(row[name].take(same) for name in ("row", "doc_id", "n_bytes")), pa.array(range(len(parts)), pa.int32()), pa.array(parts, pa.string()),
                ], ["row", "doc_id", "n_bytes", "chunk", "text"])

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(0, len(batch), 200):
                part = batch.slice(i, 200)
                maps = chunk_maps(part["text"], transducer(tokenizer_path))
                yield pa.RecordBatch.from_arrays([
                    *(part[name] for name in ("row", "doc_id", "n_bytes", "chunk")), *(pa.array(column, kind) for column, kind in zip(zip(*maps), (pa.string(), pa.int64(), pa.string()))),
                ], ["row", "doc_id", "n_bytes", "chunk", *ChunkMap._fields])

    def join(group: pa.Table) -> pa.Table:
        counter, group = transducer(tokenizer_path), group.sort_by("chunk")
        whole = join_maps((ChunkMap(*row) for row in zip(*(group[name].to_pylist() for name in ChunkMap._fields))), counter)
        return group.slice(0, 1).select(["doc_id", "n_bytes"]).append_column("n_tokens", pa.array([tokens_of(whole, counter)], pa.int64()))

    long = F.char_length("text") > chunk
    ids = documents.schema["doc_id"].dataType.simpleString()
    result = f"doc_id {ids}, n_bytes long, n_tokens long"
    # The number of a row comes straight from the scan, so a repeated task gives the same.
    chunks = texts.withColumn("row", F.monotonically_increasing_id()).where(long).mapInArrow(cut, f"row long, doc_id {ids}, n_bytes long, chunk int, text string")
    maps = chunks.repartition("row", "chunk").mapInArrow(measure, f"row long, doc_id {ids}, n_bytes long, chunk int, head string, count long, tail string")
    # A text has at most 2 GB, so few chunks are joined in one place.
    counted = texts.where(~long).mapInArrow(count, result).unionAll(maps.groupBy("row").applyInArrow(join, result))
    return counted.withColumn("over_limit", F.col("n_tokens") > limit)


def document_token_counts(spark: SparkSession, folder: str, tokenizer_folder: str | None = None) -> DataFrame:
    """Count the tokens of every document and flag those too long for a training sequence."""
    return count_tokens(read_documents(spark, folder), vocabulary(tokenizer_folder, "word_bpe_49k.json"))
