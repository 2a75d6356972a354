"""Pack tokenised documents into fixed-length training sequences with little padding.

Documents are tokenised where they lie; only piece lengths travel. Pieces are dealt to shards
of bounded size. Each shard starts from best-fit decreasing and then improves by local
search: documents move between underfull sequences, one for one, two for one or one way,
whenever that raises the sum of squared fills. Raising it empties some sequences and fills
others, and empty ones are dropped.
"""

from __future__ import annotations

import json
import zlib
from bisect import bisect_left
from collections import defaultdict
from collections.abc import Callable, Iterator
from functools import cache

import numpy as np
import pandas as pd
import tiktoken
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType
from tokenizers import Tokenizer

from salesmart.llm.tables import keep, map_rows, read_documents, vocabulary

LENGTH = 2048
END = 0
#: Pieces a shard holds on average. A shard wastes about one sequence.
SHARD = 50_000

#: How a byte-level vocabulary splits text before merging.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


@cache
def byte_tokenizer(path: str) -> tiktoken.Encoding:
    """A byte-level BPE vocabulary in the JSON format of the tokenizers library.

    Token ids follow the order of merges, so they serve as merge ranks; the encoder used here
    gives the same ids several times faster. Special tokens are left out.
    """
    printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
    letters = {chr(b): b for b in printable} | {chr(256 + i): b for i, b in enumerate(b for b in range(256) if b not in set(printable))}
    with open(path, encoding="utf-8") as file:
        content = json.load(file)
    special = {token["content"] for token in content["added_tokens"]}
    ranks = {bytes(letters[c] for c in token): i for token, i in content["model"]["vocab"].items() if token not in special}
    return tiktoken.Encoding("bytes", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens={})


@cache
def byte_encoder(path: str) -> Callable[[str], list[int]]:
    """Encodes texts like the tokenizers library, which has to read those that hold a special token literally."""
    fast, whole = byte_tokenizer(path).encode_ordinary, Tokenizer.from_file(path)
    special = [token.content for token in whole.get_added_tokens_decoder().values()]

    def encode(text: str) -> list[int]:
        return whole.encode(text, add_special_tokens=False).ids if any(token in text for token in special) else fast(text)

    return encode


def piece_starts(size: int, length: int = LENGTH) -> list[int]:
    """Where a document of ``size`` tokens is cut: only the first piece may be shorter than ``length``."""
    return [0, *range(size % length or length, size, length)]


def best_fit(sizes: list[int], length: int) -> list[list[int]]:
    """Best-fit decreasing: each piece goes to the fullest bin that still has room for it."""
    bins: list[list[int]] = []
    room: dict[int, list[int]] = defaultdict(list)
    open_rooms: list[int] = []  # sorted
    for i in sorted(range(len(sizes)), key=lambda i: (-sizes[i], i)):
        k = bisect_left(open_rooms, sizes[i])
        if k == len(open_rooms):
            chosen, left = len(bins), length
            bins.append([])
        else:
            left = open_rooms[k]
            chosen = room[left].pop()
            if not room[left]:
                open_rooms.pop(k)
        bins[chosen].append(i)
        if left := left - sizes[i]:
            if not room[left]:
                open_rooms.insert(bisect_left(open_rooms, left), left)
            room[left].append(chosen)
    return bins


def _choices(members: list[int], sizes: list[int]) -> dict[int, tuple[int, ...]]:
    """One or two pieces of a bin for every total size they can have; equal totals count once."""
    distinct = {sizes[i]: i for i in members}
    single = {size: (i,) for size, i in distinct.items()}
    few = members if len(members) <= 16 else list(distinct.values())[:16]
    return {sizes[i] + sizes[j]: (i, j) for n, i in enumerate(few) for j in few[:n]} | single


def _better_exchange(a: list[int], b: list[int], sizes: list[int], room: int) -> tuple[tuple[int, ...], tuple[int, ...]] | None:
    """Pieces to send from ``b`` to ``a`` and back that fill ``a`` the most, at most by ``room``.

    ``a`` is at least as full as ``b``, so sending it more than it returns raises the sum of
    squared fills. One-way moves, one for one, two for one and one for two are tried.
    """
    give, back = _choices(b, sizes), {0: ()} | _choices(a, sizes)
    totals, best, change = sorted(give), 0, None
    for returned, pieces in back.items():
        k = bisect_left(totals, returned + room + 1) - 1
        while k >= 0 and totals[k] - returned > best:
            if len(pieces) < 2 or len(give[totals[k]]) < 2:
                best, change = totals[k] - returned, (give[totals[k]], pieces)
                break
            k -= 1
        if best == room:
            break
    return change


def improve(bins: list[list[int]], sizes: list[int], length: int, partners: int = 8) -> list[list[int]]:
    """Local search over underfull bins until no exchange with a near partner helps.

    Each accepted exchange raises the sum of squared fills, so the search ends. ``partners``
    is how many of the emptiest bins each bin tries to take from before it is left as it is.
    The search also ends when no packing could use fewer bins.
    """
    fill = [sum(sizes[i] for i in b) for b in bins]
    under = sorted((k for k in range(len(bins)) if fill[k] < length), key=lambda k: (fill[k], k))
    spare = len(bins) - -(-sum(fill) // length)
    taker = len(under) - 1
    while taker > 0 and spare > 0:
        a, changed = under[taker], False
        for giver in under[: min(partners, taker)]:
            if not bins[giver] or fill[giver] > fill[a]:
                continue
            change = _better_exchange(bins[a], bins[giver], sizes, length - fill[a])
            if change:
                given, back = change
                bins[a] = [i for i in bins[a] if i not in back] + list(given)
                bins[giver] = [i for i in bins[giver] if i not in given] + list(back)
                moved = sum(sizes[i] for i in given) - sum(sizes[i] for i in back)
                fill[a] += moved
                fill[giver] -= moved
                spare -= not bins[giver]
                changed = True
                break
        if not changed or fill[a] == length:
            taker -= 1
        under[:taker] = [k for k in under[:taker] if bins[k]]
        taker = min(taker, len(under) - 1)
    return [b for b in bins if b]


def token_pieces(documents: DataFrame, tokenizer_path: str, length: int = LENGTH, with_ids: bool = False) -> DataFrame:
    """Tokenise whole texts, end each with token 0, and cut those longer than ``length``.

    Gives ``doc_id``, ``piece``, ``start``, ``length`` and ``ids_crc32`` (of the piece's ids as
    little-endian 32-bit integers), and with ``with_ids`` the ``ids`` themselves. NULL text is read
    as empty: one piece with the end token.
    """
    columns = ["doc_id", "piece", "start", "length", "ids_crc32", *["ids"] * with_ids]

    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        encode = byte_encoder(tokenizer_path)
        for batch in batches:
            rows = []
            for doc, text in zip(batch["doc_id"], batch["text"], strict=True):
                ids = np.array([*encode(text or ""), END], "<u4")
                starts = piece_starts(len(ids), length)
                for piece, (start, stop) in enumerate(zip(starts, [*starts[1:], len(ids)], strict=True)):
                    part = ids[start:stop]
                    rows.append((doc, piece, start, stop - start, zlib.crc32(part.tobytes()), *[part.astype("i4")] * with_ids))
            yield pd.DataFrame(rows, columns=columns)

    schema = StructType([documents.schema["doc_id"], *StructType.fromDDL("piece int, start long, length long, ids_crc32 long" + ", ids array<int>" * with_ids)])
    return map_rows(documents.select("doc_id", "text"), cut, schema)


def pack(pieces: DataFrame, length: int = LENGTH, shard: int = SHARD) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to ``pieces``, which must have ``length`` and any key columns.

    Every piece is placed once; sequences have no gaps and hold at most ``length`` tokens.
    Full pieces are sequences of their own; the rest is packed shard by shard.
    """
    shards = max(1, -(-pieces.count() // shard))
    order = ["length", *(c for c in pieces.columns if c != "length")]
    dealt = pieces.withColumn("_shard", F.pmod(F.xxhash64(*order), F.lit(shards)))
    # As text, because pandas would round large ids beside a NULL.
    ids = {f.name: f.dataType for f in pieces.schema if f.name == "doc_id"}
    dealt = dealt.withColumns({name: F.col(name).cast("string") for name in ids})
    schema = StructType([StructField(f.name, StringType()) if f.name in ids else f for f in pieces.schema]).add("sequence_id", "long").add("offset", "long")

    def place(group: pd.DataFrame) -> pd.DataFrame:
        # A fixed order makes a repeated task give the same sequences.
        group = group.sort_values(order, kind="stable").reset_index(drop=True)
        sizes = group["length"].tolist()
        sequence, offset = np.zeros(len(group), np.int64), np.zeros(len(group), np.int64)
        for number, members in enumerate(improve(best_fit(sizes, length), sizes, length)):
            at = 0
            for i in members:
                sequence[i], offset[i] = number, at
                at += sizes[i]
        group["sequence_id"] = group["_shard"] * 2**32 + sequence
        group["offset"] = offset
        return group.drop(columns="_shard")

    return dealt.groupBy("_shard").applyInPandas(place, schema).withColumns({name: F.col(name).cast(kind) for name, kind in ids.items()})


def pack_documents(documents: DataFrame, tokenizer_path: str, length: int = LENGTH) -> DataFrame:
    """Place every document of ``documents`` (``doc_id``, ``text``) in training sequences.

    NULL text is read as empty. Rows that share an id, or have none, are placed one by one.
    """
    return pack(keep(token_pieces(documents, tokenizer_path, length), "pieces"), length)


def pack_with_ids(documents: DataFrame, tokenizer_path: str, length: int = LENGTH) -> DataFrame:
    """:func:`pack_documents` with the token ``ids`` of every piece, ready to train on.

    Sequences follow from joining the ``ids`` of one ``sequence_id`` in order of ``offset``. Only
    lengths take part in packing; the ids meet their places in a join afterwards.
    """
    pieces = token_pieces(documents, tokenizer_path, length, with_ids=True)
    pieces = keep(pieces.withColumn("_row", F.monotonically_increasing_id()), "pieces")
    return pack(pieces.drop("ids"), length).join(pieces.select("_row", "ids"), "_row").drop("_row")


def packed_sequences(spark: SparkSession, folder: str, tokenizer_folder: str | None = None) -> DataFrame:
    """Lay all documents out in as few sequences of 2048 tokens as the search finds."""
    return pack_documents(read_documents(spark, folder), vocabulary(tokenizer_folder, "byte_bpe_50k.json"))
