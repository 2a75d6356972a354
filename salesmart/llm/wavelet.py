"""Token ids in compressed files that can be searched without unpacking them.

The corpus is tokenised in id order and cut into shards. Each shard is one Parquet file with a
wavelet matrix: one plane of bits per binary digit of the ids, each plane stably sorted by
the digits before it, with running counts of ones. That takes about as much room as the packed
ids, compresses further, and answers which token is at a place, how often a token occurs in a
range, and where.
"""

from __future__ import annotations

import re
import zlib
from collections.abc import Iterator
from functools import cache
from itertools import accumulate, chain

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType
from tokenizers import Tokenizer, normalizers

from salesmart.llm.tables import read_documents, vocabulary
from salesmart.session import new_work_dir, small_batches

END = 1
#: Ids a shard holds before it is closed; a document is never split.
SHARD = 4_000_000
#: Bytes of a plane between two running counts.
STRIDE = 64


class WaveletMatrix:
    """A sequence of ids below 2**bits as bit planes with rank and select."""

    def __init__(self, planes: np.ndarray, size: int) -> None:
        self.planes, self.size = planes, size
        padded = np.zeros((len(planes), -(-planes.shape[1] // STRIDE) * STRIDE), np.uint8)
        padded[:, : planes.shape[1]] = planes
        blocks = np.bitwise_count(padded).reshape(len(planes), -1, STRIDE).sum(axis=2, dtype=np.int64)
        self.counts = np.concatenate([np.zeros((len(planes), 1), np.int64), blocks.cumsum(axis=1)], axis=1)
        self.zeros = size - self.counts[:, -1]

    @classmethod
    def build(cls, ids: np.ndarray, bits: int = 16) -> WaveletMatrix:
        planes, ids = np.zeros((bits, -(-len(ids) // 8)), np.uint8), ids.astype(np.uint16 if bits <= 16 else np.uint32)
        size = len(ids)
        for level in range(bits):
            ones = (ids & ids.dtype.type(1 << (bits - 1 - level))).astype(bool)
            planes[level] = np.packbits(ones)
            ids = np.concatenate([ids[~ones], ids[ones]])
        return cls(planes, size)

    def ids(self) -> np.ndarray:
        """The whole sequence."""
        bits = len(self.planes)
        values = np.zeros(self.size, np.uint16 if bits <= 16 else np.uint32)
        for level in range(bits - 1, -1, -1):
            ones = np.unpackbits(self.planes[level], count=self.size).view(bool)
            above = np.empty_like(values)
            above[~ones] = values[: self.zeros[level]]
            above[ones] = values[self.zeros[level] :] | values.dtype.type(1 << (bits - 1 - level))
            values = above
        return values

    def _ones(self, level: int, end: int) -> int:
        """Ones in the first ``end`` places of a plane."""
        block, byte, plane = end // (8 * STRIDE), end // 8, self.planes[level]
        total = int(self.counts[level, block]) + int(np.bitwise_count(plane[block * STRIDE : byte]).sum())
        return total + (int(plane[byte]) >> (8 - end % 8)).bit_count() if end % 8 else total

    def access(self, place: int) -> int:
        """The id at ``place``."""
        value = 0
        for level in range(len(self.planes)):
            bit = int(self.planes[level, place // 8]) >> (7 - place % 8) & 1
            ones = self._ones(level, place)
            place = int(self.zeros[level]) + ones if bit else place - ones
            value = value << 1 | bit
        return value

    def _range(self, value: int, start: int, end: int) -> tuple[int, int]:
        for level in range(len(self.planes)):
            a, b = self._ones(level, start), self._ones(level, end)
            if value >> (len(self.planes) - 1 - level) & 1:
                start, end = int(self.zeros[level]) + a, int(self.zeros[level]) + b
            else:
                start, end = start - a, end - b
        return start, end

    def count(self, value: int, start: int = 0, end: int | None = None) -> int:
        """How often ``value`` occurs from ``start`` up to ``end``."""
        first, last = self._range(value, start, self.size if end is None else end)
        return last - first

    def _select(self, level: int, bit: int, rank: int) -> int:
        """Place of the ``rank``-th (from 0) ``bit`` in a plane."""
        seen = self.counts[level] if bit else np.minimum(np.arange(self.counts.shape[1]) * 8 * STRIDE, self.size) - self.counts[level]
        block = int(np.searchsorted(seen, rank, side="right")) - 1
        part = np.unpackbits(self.planes[level, block * STRIDE : (block + 1) * STRIDE])
        return block * 8 * STRIDE + int(np.flatnonzero(part == bit)[rank - int(seen[block])])

    def occurrences(self, value: int) -> list[int]:
        """All places of ``value``."""
        first, last = self._range(value, 0, self.size)
        places = []
        for place in range(first, last):
            for level in range(len(self.planes) - 1, -1, -1):
                bit = value >> (len(self.planes) - 1 - level) & 1
                place = self._select(level, bit, place - int(self.zeros[level]) if bit else place)
            places.append(place)
        return places


class WordEncoder:
    """Encodes texts word by word, and remembers words.

    For vocabularies that drop white space, read capitals as small letters and never join
    letters with signs; the ids are the same as for the whole text. Texts that hold a special
    token literally are left to the library, which gives it one id.
    """

    #: A letter and a sign after it. An apostrophe may belong to the word, and the small form of
    #: a capital beyond A to Z may end in a mark that belongs to the sign.
    PARTED = r"([A-Za-z\p{Ll}])([!-&(-/:-@\[-`{-~])"
    #: Small letters that no normalising changes; words of them alone are one piece.
    LETTERS = "abcdefghijklmnopqrstuvwxyzßàáâãäåæçèéêëìíîïðñòóôõöøùúûüýþÿ"

    def __init__(self, path: str, remembered: int = 150_000) -> None:
        self.tokenizer, self.remembered = Tokenizer.from_file(path), remembered
        self.plain = Tokenizer.from_file(path)  # small ASCII letters and signs need no normalising
        self.plain.normalizer = normalizers.Sequence([])
        self.tokenizer.encode_special_tokens = self.plain.encode_special_tokens = True
        self.whole = Tokenizer.from_file(path)
        self.model, self.lettered = self.whole.model, re.compile(f"[{self.LETTERS}]+").fullmatch
        #: How the model spells each letter.
        self.spelling = {ord(letter): self.whole.pre_tokenizer.pre_tokenize_str(letter)[0][0] for letter in self.LETTERS}
        self.special = "|".join(re.escape(token.content) for token in self.whole.get_added_tokens_decoder().values())
        self.known: dict[str, bytes] = {"": b""}
        self.older: dict[str, bytes] = {}

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts in a row, and how many each text has. NULL is read as empty."""
        texts = pc.fill_null(texts, "").cast(pa.large_string())
        special = pc.match_substring_regex(texts, self.special) if self.special else pa.array([False] * len(texts))
        places = np.flatnonzero(special.to_numpy(zero_copy_only=False))
        if not len(places):
            return self._encode_words(texts)
        ids, sizes = self._encode_words(pc.if_else(special, pa.scalar("", pa.large_string()), texts))
        own = [self.whole.encode(text, add_special_tokens=False).ids for text in texts.filter(special).to_pylist()]
        lengths = np.fromiter(map(len, own), np.int64, len(own))
        ids = np.insert(ids, np.repeat(sizes.cumsum()[places], lengths), np.concatenate(own))
        sizes[places] = lengths
        return ids, sizes

    def _encode_words(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        # Small letters come second: pc.ascii_lower misreads a slice that was cast.
        parted = pc.replace_substring_regex(texts, self.PARTED, r"\1 \2")
        split = pc.ascii_split_whitespace(pc.ascii_lower(parted))
        words = split.flatten().dictionary_encode()
        tokens = self._look_up(words.dictionary.to_numpy(zero_copy_only=False).tolist())
        kinds = words.indices.to_numpy()
        sizes = np.fromiter(map(len, tokens), np.int64, len(tokens)) // 4
        ends = np.concatenate([[0], sizes[kinds].cumsum()])
        # Each word's ids are copied from where its kind has them.
        shift = (sizes.cumsum() - sizes)[kinds] - ends[:-1]
        ids = np.frombuffer(b"".join(tokens), "<u4")[np.repeat(shift, sizes[kinds]) + np.arange(ends[-1])]
        last = np.concatenate([[0], pc.list_value_length(split).to_numpy().cumsum()])
        return ids, np.diff(ends[last])

    def _look_up(self, words: list[str]) -> list[bytes]:
        if len(self.known) > self.remembered:  # words in use come back from the older half
            self.known, self.older = {"": b""}, self.known
        found = [*map(self.known.get, words)]
        missing = [word for word, ids in zip(words, found) if ids is None]
        if not missing:
            return found
        again = [word for word in missing if word in self.older]
        self.known.update((word, self.older[word]) for word in again)
        new = [word for word in missing if word not in self.older] if again else missing
        letters = [word for word in new if self.lettered(word)]
        for i in range(0, len(letters), 5000):
            self._learn_letters(letters[i : i + 5000])
        others = sorted((word for word in new if not self.lettered(word)), key=lambda word: (word.isalpha(), word.isascii()))
        for i in range(0, len(others), 256):  # the library is fastest on texts of moderate length
            self._learn(others[i : i + 256])
        return [*map(self.known.__getitem__, words)]

    def _learn_letters(self, words: list[str]) -> None:
        """Words of plain small letters go to the library's model as they are."""
        spelled = [word if word.isascii() else word.translate(self.spelling) for word in words]
        encoded = [[token.id for token in self.model.tokenize(word)] for word in spelled]
        ids = np.fromiter(chain.from_iterable(encoded), "<u4").tobytes()
        ends = [0, *accumulate(4 * len(one) for one in encoded)]
        self.known.update((word, ids[a:b]) for word, a, b in zip(words, ends, ends[1:]))

    def _learn(self, words: list[str]) -> None:
        text = " ".join(words)
        encoded = (self.plain if text.isascii() else self.tokenizer).encode(text, add_special_tokens=False)
        ids, pieces = np.array(encoded.ids, "<u4").tobytes(), encoded.word_ids
        if words[0].isalpha() and pieces and pieces[-1] + 1 == len(words):  # one piece each
            cuts = np.searchsorted(pieces, np.arange(len(words) + 1))
        else:
            starts = [start for start, _ in encoded.offsets]
            cuts = np.searchsorted(starts, np.cumsum([0, *(len(word) + 1 for word in words)]))
        cuts = (4 * cuts).tolist()
        self.known.update((word, ids[a:b]) for word, a, b in zip(words, cuts, cuts[1:]))


@cache
def word_encoder(path: str) -> WordEncoder:
    return WordEncoder(path)


def write_tokens(documents: DataFrame, tokenizer_path: str, path: str, shard: int = SHARD) -> None:
    """Tokenise ``documents`` (``doc_id``, ``text``) and write one file per shard under ``path``.

    Shards follow ascending ``doc_id`` (NULL first). Every document ends with token 1; NULL text
    is read as empty. Repeated ids are written as often as they occur. A file has as many planes
    as the ids of the vocabulary have binary digits.
    """
    bits = (Tokenizer.from_file(tokenizer_path).get_vocab_size() - 1).bit_length()
    longs = pa.list_(pa.int64())
    schema = pa.schema({"part": pa.int32(), "shard": pa.int32(), "n_tokens": pa.int64(), "docs": longs, "lengths": longs, "planes": pa.binary()})

    def pack(part: int, number: int, docs: list, lengths: list, ids: list) -> pa.RecordBatch:
        planes = WaveletMatrix.build(np.concatenate(ids), bits).planes
        return pa.RecordBatch.from_pylist([{
            "part": part, "shard": number, "n_tokens": sum(map(len, ids)), "docs": docs, "lengths": lengths, "planes": planes.tobytes(),
        }], schema)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, docs, lengths, ids, held, number, part = word_encoder(tokenizer_path), [], [], [], 0, 0, 0
        for batch in batches:
            for i in range(0, len(batch), 1000):
                some = batch.slice(i, 1000)
                part = some["part"][0].as_py()
                found, sizes = encoder.encode(some["text"])
                docs += some["doc_id"].to_pylist()
                lengths += (sizes + 1).tolist()
                ids.append(np.insert(found.astype("<u4"), sizes.cumsum(), END))
                held += len(ids[-1])
                if held >= shard:
                    yield pack(part, number, docs, lengths, ids)
                    docs, lengths, ids, held, number = [], [], [], 0, number + 1
        if docs:
            yield pack(part, number, docs, lengths, ids)

    with small_batches(documents.sparkSession):
        (
            documents.select("doc_id", "text").repartitionByRange("doc_id").sortWithinPartitions("doc_id", F.xxhash64("text"))
            .select("doc_id", "text", F.spark_partition_id().alias("part"))
            .mapInArrow(encode, "part int, shard int, n_tokens long, docs array<long>, lengths array<long>, planes binary")
            .write.option("maxRecordsPerFile", 1).option("compression", "zstd").parquet(path)
        )


def read_tokens(spark: SparkSession, path: str) -> DataFrame:
    """Read the files back: ``doc_id``, ``start`` (ids of all documents before it) and ``ids``, per document."""
    return _per_document(spark, path, "ids binary", lambda ids: ids.tobytes())


def _per_document(spark: SparkSession, path: str, column: str, of) -> DataFrame:
    shards = spark.read.parquet(path)
    # Few numbers per file: sums per part first, so that no window holds all files.
    parts = shards.groupBy("part").agg(F.sum("n_tokens").alias("n")).selectExpr("part", "sum(n) over (order by part) - n as before")
    starts = shards.select("part", "shard", "n_tokens").join(F.broadcast(parts), "part").selectExpr(
        "part", "shard", "before + sum(n_tokens) over (partition by part order by shard) - n_tokens as first"
    )

    def unpack(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for part, shard, size, docs, lengths, planes in batch.itertuples(index=False):
                bits = np.frombuffer(planes, np.uint8)
                ids = WaveletMatrix(bits.reshape(-1, -(-size // 8)), size).ids().astype("<u4")
                ends = np.cumsum(lengths)
                values = [of(ids[b - n : b]) for b, n in zip(ends, lengths, strict=True)]
                yield pd.DataFrame({
                    "part": part, "shard": shard, "doc_id": pd.array(docs, "Int64"), "within": ends - lengths, "n_tokens": lengths, column.split()[0]: values,
                })

    schema = StructType.fromDDL(f"part int, shard int, doc_id long, within long, n_tokens long, {column}")
    found = shards.select("part", "shard", "n_tokens", "docs", "lengths", "planes").mapInPandas(unpack, schema)
    return found.join(starts, ["part", "shard"]).select("doc_id", (F.col("first") + F.col("within")).alias("start"), "n_tokens", column.split()[0])


def token_files(spark: SparkSession, folder: str, tokenizer_folder: str | None = None) -> DataFrame:
    """Store the tokenised corpus as searchable files, and list each document as read from them."""
    path = new_work_dir(spark, "tokens")
    write_tokens(read_documents(spark, folder), vocabulary(tokenizer_folder, "word_bpe_49k.json"), path)
    return _per_document(spark, path, "ids_crc32 long", lambda ids: zlib.crc32(ids.tobytes()))
