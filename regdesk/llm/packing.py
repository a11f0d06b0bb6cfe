"""Packing tokenised documents into training sequences of equal length.

Documents longer than a sequence are cut at multiples of its length. The full
pieces are sequences of their own; the rest are packed first-fit decreasing: the
longest first, each into the first sequence with room for it, found through a
tournament tree over the room left. Documents are dealt at random into groups of
bounded size, each packed on its own.
"""

from __future__ import annotations

import base64
import re
import zlib
from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from regdesk.session import work_folder

PIECES = ("doc_id long, start long, length long, ids_crc32 long, doc_tokens long")
GROUP_PIECES = 20_000
# How byte-level BPE splits a text before merging.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
# White space that SPLIT's engine may run out of stack on.
LONG_SPACE = re.compile(r"(?<![^\S\x1c-\x1f])[^\S\x1c-\x1f]{100000,}")


def first_fit_decreasing(lengths: np.ndarray, capacity: int) -> tuple[np.ndarray, np.ndarray]:
    """Bin number and offset in it of each length, longest first into the first bin with room.

    ``tree[1]`` is the most room in any bin; going down to the left child
    whenever it has room enough ends at the first bin that fits.
    """
    n = len(lengths)
    leaves = 1 << max(0, (n - 1).bit_length())
    tree = [capacity] * (2 * leaves)
    bins, offsets = np.zeros(n, np.int64), np.zeros(n, np.int64)
    for i in np.argsort(-lengths, kind="stable").tolist():
        size, node = int(lengths[i]), 1
        while node < leaves:
            node *= 2
            if tree[node] < size:
                node += 1
        bins[i], offsets[i] = node - leaves, capacity - tree[node]
        tree[node] -= size
        while node > 1:
            node //= 2
            most = max(tree[2 * node], tree[2 * node + 1])
            if tree[node] == most:
                break
            tree[node] = most
    return bins, offsets


def encoder(ranks: str) -> Callable[[str], list[int]]:
    """From a text to its ids by the byte-level BPE whose ranks lie in a ``.tiktoken`` file."""
    with open(ranks, "rb") as lines:
        merges = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
    split, whole = (tiktoken.Encoding("ranks", pat_str=p, mergeable_ranks=merges, special_tokens={}).encode_ordinary
                    for p in (SPLIT, r"(?s:.+)"))

    def encode(text: str) -> list[int]:
        ids, at = [], 0
        for space in LONG_SPACE.finditer(text) if len(text) >= 100_000 else ():
            # One piece, but for its last character, which belongs to the word after it.
            end = space.end() - (space.end() < len(text))
            ids += split(text[at:space.start()]) + whole(text[space.start():end])
            at = end
        return ids + split(text[at:])

    return encode


def pieces(docs: DataFrame, tokenizer: str, capacity: int = 2048, end_id: int = 1) -> DataFrame:
    """``PIECES`` of every document: its ids and ``end_id``, cut at multiples of ``capacity``.

    ``tokenizer`` is a file of byte-level BPE ranks that every executor can open.
    Names of special tokens in a text are ordinary text. A null text has no ids
    but ``end_id``.
    """
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = encoder(tokenizer)
        for batch in batches:
            out = []
            for doc, text in zip(batch.column("doc_id").to_pylist(), batch.column("text")):
                ids = encode(text.as_py() or "")
                raw, total = np.array([*ids, end_id], "<u4"), len(ids) + 1
                out += [(doc, at, min(capacity, total - at), zlib.crc32(raw[at:at + capacity].tobytes()), total)
                        for at in range(0, total, capacity)]
            yield pa.RecordBatch.from_arrays(
                [pa.array(c, pa.int64()) for c in (zip(*out) if out else [()] * 5)],
                ["doc_id", "start", "length", "ids_crc32", "doc_tokens"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(cut, PIECES)


def pack(docs: DataFrame, tokenizer: str, capacity: int = 2048, end_id: int = 1,
         group_pieces: int = GROUP_PIECES, seed: int = 7) -> DataFrame:
    """``pieces`` with ``sequence_id`` and ``offset``: where each piece lies.

    Sequence ids are unique, not consecutive. Groups hold about
    ``group_pieces`` pieces however many documents there are. Null and empty
    texts are one token each; repeated rows are packed as often as given.
    """
    spark, folder = docs.sparkSession, work_folder(docs.sparkSession, "packing")
    pieces(docs, tokenizer, capacity, end_id).write.parquet(folder)
    cut = spark.read.schema(PIECES).parquet(folder)
    groups = max(1, round(cut.count() / group_pieces))

    def place(group: pd.DataFrame) -> pd.DataFrame:
        group = group.sort_values(["doc_id", "start", "ids_crc32"], ignore_index=True)
        bins, offsets = first_fit_decreasing(group["length"].to_numpy(), capacity)
        at = group.pop("part").to_numpy()
        return group.assign(sequence_id=(at << 32) | bins, offset=offsets)

    return (cut.withColumn("part", F.pmod(F.xxhash64(F.lit(seed), "doc_id", "start"), F.lit(groups)))
            .groupBy("part").applyInPandas(place, f"{PIECES}, sequence_id long, offset long"))
