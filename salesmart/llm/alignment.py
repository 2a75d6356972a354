"""How the tokens of two tokenizers line up over the same texts.

Texts are first brought together by their full text, so that copies are tokenised and aligned
once; counts of linked ids are weighted by the number of copies. What is measured per text is
then joined to every document that has it.

Two tokens are linked where their byte ranges overlap. The ends of both token sequences cut a
text into stretches, and each stretch is one link, so both alignments are found in one walk over
the bytes.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import cache
from hashlib import sha256
from itertools import accumulate, chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from salesmart.llm.packing import byte_tokenizer
from salesmart.llm.tables import keep, read_documents, vocabulary
from salesmart.session import small_batches

#: Characters of text that are aligned at once; a longer text is aligned alone.
SLICE = 400_000
#: Words whose ids are remembered.
REMEMBERED = 150_000
#: Links of texts that are counted or looked up at once; a text with more is taken alone.
LINKS = 200_000
#: Linked id pairs whose counts are held at once.
BLOCK = 4_000_000


class Side:
    """One tokenizer: the bytes and the decimal digits (padded with zero bytes) of every id, and the ids of words seen."""

    def __init__(self, pieces: list[bytes]) -> None:
        self.pieces = pieces
        self.lengths = np.fromiter(map(len, pieces), np.int64, len(pieces))
        self.digits = np.arange(len(pieces)).astype("S10").view(np.uint8).reshape(-1, 10)
        self.known: dict[str, bytes] = {}
        self.changed: set[str] = set()

    def encode_words(self, words: list[str]) -> list[list[int]]:
        """Ids of ``words``, which all begin with a space."""
        raise NotImplementedError

    def joined(self, ids: np.ndarray) -> bytes:
        return b"".join(map(self.pieces.__getitem__, ids.tolist()))

    def learn(self, words: set[str]) -> None:
        if len(self.known) > REMEMBERED:
            self.known, self.changed = {}, set()
        new = [*words.difference(self.known)]
        encoded = self.encode_words(new)
        ids = np.fromiter(chain.from_iterable(encoded), "<u4")
        data, ends = ids.tobytes(), [0, *accumulate(4 * len(one) for one in encoded)]
        self.known.update((word, data[a:b]) for word, a, b in zip(new, ends, ends[1:]))
        if self.joined(ids) != "".join(new).encode():
            self.changed.update(word for word, one in zip(new, encoded) if b"".join(map(self.pieces.__getitem__, one)) != word.encode())

    def encode(self, words: list[str]) -> np.ndarray | None:
        """Ids of a text cut into known ``words``, None if they do not give it back."""
        ids = np.frombuffer(b"".join(map(self.known.__getitem__, words)), "<u4").astype(np.int64)
        return ids if self.changed.isdisjoint(words) or self.joined(ids) == "".join(words).encode() else None


class ByteSide(Side):
    """A byte-level vocabulary; texts are read with a space before them."""

    def __init__(self, path: str) -> None:
        self.encoding = byte_tokenizer(path)
        pieces = [b""] * self.encoding.n_vocab
        for piece in self.encoding.token_byte_values():
            pieces[self.encoding.encode_single_token(piece)] = piece
        super().__init__(pieces)

    def encode_words(self, words: list[str]) -> list[list[int]]:
        return [*map(self.encoding.encode_ordinary, words)]


class PieceSide(Side):
    """A vocabulary of pieces, which puts a space before texts by itself."""

    def __init__(self, path: str) -> None:
        self.processor = SentencePieceProcessor(model_file=path)
        pieces = self.processor.id_to_piece(list(range(self.processor.get_piece_size())))
        #: Whether no piece goes on over the start of a run of spaces.
        self.apart = not any("▁" in piece.lstrip("▁") for piece in pieces)
        byte = re.compile(r"<0x([0-9A-F]{2})>")
        super().__init__([bytes([int(m[1], 16)]) if (m := byte.fullmatch(p)) else p.replace("▁", " ").encode() for p in pieces])

    def encode_words(self, words: list[str]) -> list[list[int]]:
        # The processor adds the first space, but not before nothing.
        space = [self.processor.piece_to_id("▁")]
        return [ids or space for ids in self.processor.encode([word[1:] for word in words], num_threads=1)]


@cache
def sides(first: str, second: str) -> tuple[ByteSide, PieceSide]:
    return ByteSide(first), PieceSide(second)


def split_text(text: str, apart: bool = True) -> list[str]:
    """``text`` with a space before it, cut at spaces after something else than white space.

    No token of either side goes over such a cut, so words can be encoded apart, and only once.
    """
    return re.findall(r" \s*(?:\S++[^\S ]\s*)*\S*", f" {text}") if apart else [f" {text}"]


def _numbers(side: Side, ids: np.ndarray, last: np.ndarray, sign: bytes) -> np.ndarray:
    """Each id in decimal with a comma, or with ``sign`` where a group ends, as bytes padded with zeros."""
    out = np.empty((len(ids), 11), np.uint8)
    out[:, :10] = side.digits[ids]
    out[:, 10] = np.where(last, ord(sign), ord(","))
    return out


def align(a: np.ndarray, b: np.ndarray, first: Side, second: Side) -> tuple[np.ndarray, np.ndarray, int, bytes]:
    """Linked places of two encodings of the same bytes, the number of groups, and the groups as text.

    A group ends where tokens of both end. Groups are written ``a1,a2|b1;a3|b2``.
    """
    ends_a, ends_b = first.lengths[a].cumsum(), second.lengths[b].cumsum()
    marks = np.zeros(ends_a[-1] + 1, np.uint8)
    marks[ends_a] = 1
    marks[ends_b] += 2
    stretches = np.flatnonzero(marks)
    kinds = marks[stretches]
    in_a, in_b = kinds & 1 == 1, kinds >= 2
    link_a, link_b = in_a.cumsum() - in_a, in_b.cumsum() - in_b
    last_a, last_b = kinds[in_a] == 3, kinds[in_b] == 3
    # A token of one side stands behind the other side's tokens of all groups before it.
    group_a, group_b = last_a.cumsum() - last_a, last_b.cumsum() - last_b
    before_a = np.append(0, np.flatnonzero(last_b) + 1)[group_a]
    before_b = (np.flatnonzero(last_a) + 1)[group_b]
    text = np.zeros((len(a) + len(b), 11), np.uint8)
    text[np.arange(len(a)) + before_a] = _numbers(first, a, last_a, b"|")
    text[np.arange(len(b)) + before_b] = _numbers(second, b, last_b, b";")
    return link_a, link_b, int((kinds == 3).sum()), text[text != 0][:-1].tobytes()


def aligned_texts(texts: DataFrame, first: str, second: str) -> DataFrame:
    """Align every row of ``texts`` (``key``, ``text``, ``copies``); texts that either side changes are left out.

    Gives ``key``, ``copies``, ``n_a``, ``n_b``, ``n_groups``, ``groups_sha256`` and ``links``: the linked
    ids as little-endian 64-bit numbers with the first side's id in the upper half.
    """

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        left, right = sides(first, second)
        for batch in batches:
            sizes = pc.utf8_length(batch["text"]).to_numpy(zero_copy_only=False).astype(np.int64)
            cuts = np.flatnonzero(np.diff(np.concatenate([[-1], sizes.cumsum() // SLICE])))
            for start, stop in zip(cuts, [*cuts[1:], len(batch)]):
                part = batch.slice(start, stop - start)
                rows, given = [], [split_text(text, right.apart) for text in part["text"].to_pylist()]
                distinct = {word for words in given for word in words}
                left.learn(distinct)
                right.learn(distinct)
                for key, words, copies in zip(part["key"].to_pylist(), given, part["copies"].to_pylist(), strict=True):
                    a, b = left.encode(words), right.encode(words)
                    if a is None or b is None:
                        continue
                    link_a, link_b, groups, shown = align(a, b, left, right)
                    links = (a[link_a] << 32 | b[link_b]).astype("<i8").tobytes()
                    rows.append({
                        "key": key, "copies": copies, "n_a": len(a), "n_b": len(b), "n_groups": groups, "groups_sha256": sha256(shown).hexdigest(), "links": links,
                    })
                yield pa.RecordBatch.from_pylist(rows, schema)

    schema = pa.schema({
        "key": pa.string(), "copies": pa.int64(), "n_a": pa.int64(), "n_b": pa.int64(), "n_groups": pa.int64(), "groups_sha256": pa.string(), "links": pa.binary(),
    })
    return texts.select("key", "text", "copies").mapInArrow(work, "key string, copies long, n_a long, n_b long, n_groups long, groups_sha256 string, links binary")


def link_slices(batch: pa.RecordBatch) -> Iterator[tuple[pa.RecordBatch, np.ndarray, np.ndarray]]:
    """Cut a batch with ``links`` into rows of about ``LINKS`` links: the rows, their links in a row, and how many each has.

    Links are read where Arrow holds them, so what is worked out from them stays small however much a batch has."""
    if not len(batch):
        return
    column = batch["links"].cast(pa.large_binary())
    ends = np.frombuffer(column.buffers()[1], np.int64)[column.offset : column.offset + len(column) + 1] // 8
    links = np.frombuffer(column.buffers()[2], "<i8", int(ends[-1]))
    cuts = np.flatnonzero(np.diff(ends[:-1] // LINKS, prepend=-1))
    for start, stop in zip(cuts, [*cuts[1:], len(batch)]):
        yield batch.slice(start, stop - start), links[ends[start] : ends[stop]], np.diff(ends[start : stop + 1])


def link_counts(aligned: DataFrame) -> DataFrame:
    """How often each pair of ids (``pair``: the first side's id in the upper 32 bits) is linked over all copies, and ``best``: whether no pair with the same second id has more."""

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part, links, sizes in link_slices(batch):
                pairs, place = np.unique(links, return_inverse=True)
                copies = np.repeat(part["copies"].to_numpy(), sizes)
                # Whole numbers: exact sums need no floating point.
                total = np.zeros(len(pairs), np.int64)
                np.add.at(total, place, copies)
                yield pa.RecordBatch.from_arrays([pa.array(pairs), pa.array(total)], ["pair", "n"])

    counts = keep(aligned.select("copies", "links").mapInArrow(add, "pair long, n long").groupBy("pair").agg(F.sum("n").alias("n")), "pair-counts")
    highest = counts.groupBy(F.col("pair").bitwiseAND(2**32 - 1).alias("second")).agg(F.max("n").alias("highest"))
    return counts.join(highest, F.col("pair").bitwiseAND(2**32 - 1) == F.col("second")).select("pair", "n", (F.col("n") == F.col("highest")).alias("best"))


def link_measures(aligned: DataFrame, counts: DataFrame, block: int = BLOCK) -> DataFrame:
    """Per text of ``aligned`` the number of its links, of those that are best, and the sum of their counts.

    The counts are handed to the tasks in blocks of about ``block`` pairs, one pass each, so that
    no task ever holds more; an ordinary pair of vocabularies needs one pass.
    """
    blocks = max(1, -(-counts.count() // block))
    context, passes = aligned.sparkSession.sparkContext, []
    for number in range(blocks):
        table = counts.where(F.pmod(F.xxhash64("pair"), F.lit(blocks)) == number).toPandas().sort_values("pair")
        known = context.broadcast((table["pair"].to_numpy(np.int64), table["n"].to_numpy(np.int64), table["best"].to_numpy(bool)))

        def look_up(batches: Iterator[pa.RecordBatch], known=known) -> Iterator[pa.RecordBatch]:
            pairs, counts, best = known.value
            for batch in batches:
                for part, links, sizes in link_slices(batch):
                    codes, place = np.unique(links, return_inverse=True)
                    at = np.minimum(np.searchsorted(pairs, codes), max(len(pairs) - 1, 0))
                    found = pairs[at] == codes if len(pairs) else np.zeros(len(codes), bool)
                    starts = sizes.cumsum() - sizes
                    sums = [np.add.reduceat(np.where(found, values[at], 0).astype(np.int64)[place], starts) for values in (best, counts)] if len(pairs) else [np.zeros(len(part), np.int64)] * 2
                    yield pa.RecordBatch.from_arrays([part["key"], *map(pa.array, sums)], ["key", "n_best", "count_sum"])

        passes.append(aligned.select("key", "links").mapInArrow(look_up, "key string, n_best long, count_sum long"))
    if blocks == 1:
        return passes[0]
    measures = passes[0]
    for one in passes[1:]:
        measures = measures.unionAll(one)
    return measures.groupBy("key").agg(F.sum("n_best").alias("n_best"), F.sum("count_sum").alias("count_sum"))


def align_documents(documents: DataFrame, first: str, second: str, block: int = BLOCK) -> DataFrame:
    """Compare a byte-level (``first``) with a piece vocabulary (``second``) on ``documents`` (``doc_id``, ``text``).

    One row per row: tokens of both (``n_a``, ``n_b``), groups of tokens that cover the same bytes
    (``n_groups``), links, links that are the most frequent of their second id in the corpus (``n_best``),
    the sum of the corpus counts of the links, and a digest of the groups. Texts that are NULL or
    empty, or that a tokenizer does not give back unchanged, have zeros and an empty digest.
    Rows with a NULL or repeated ``doc_id`` are kept.
    """
    keyed = F.sha2(F.col("text"), 256)
    texts = documents.where("text <> ''").groupBy("text").agg(F.count("*").alias("copies")).withColumn("key", keyed)
    with small_batches(documents.sparkSession):
        aligned = keep(aligned_texts(texts, first, second), "aligned")
        linked = keep(link_measures(aligned, keep(link_counts(aligned), "link-counts"), block), "link-measures")
    size = (F.octet_length("links") / 8).cast("long")
    measures = aligned.select("key", "n_a", "n_b", "n_groups", size.alias("n_links"), "groups_sha256").join(linked, "key")
    numbers = ["n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum"]
    return documents.select("doc_id", keyed.alias("key")).join(measures, "key", "left").select(
        "doc_id", *(F.coalesce(n, F.lit(0)).alias(n) for n in numbers), F.coalesce("groups_sha256", F.lit("")).alias("groups_sha256")
    )


def document_alignment(spark: SparkSession, folder: str, tokenizer_folder: str | None = None) -> DataFrame:
    """Align two public vocabularies over the whole corpus."""
    return align_documents(read_documents(spark, folder), vocabulary(tokenizer_folder, "byte_bpe_50k.json"), vocabulary(tokenizer_folder, "piece_bpe_32k.model"))
