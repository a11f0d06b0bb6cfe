"""Looking up the hashed windows of all texts in one table, a few bytes each.

A row per window would shuffle many times the text. Here documents are dealt into
chunks of a few megabytes. A chunk asks for its different keys once, sorted, as
packed differences, split by key range into buckets; a bucket gathers one range of
all chunks, so a key that every document holds costs a bucket one entry a chunk;
the answers go back in the order asked. Work on either side is bounded by the
chunk and bucket sizes, whatever repeats how often. A chunk writes to a bucket only
if it has a key there, so there are never more rows than keys, however many chunks
and buckets a large corpus takes.
"""

from __future__ import annotations

import math
from collections.abc import Callable
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

CHUNK_BYTES = 4 << 20
BUCKET_KEYS = 1 << 20
ASKED = "bucket long, chunk long, round long, keys binary, extra binary"
ANSWERED = "chunk long, bucket long, round long, answer binary"
_FULL = np.array([(1 << 8 * width) - 1 for width in range(9)], np.uint64)  # the largest number of each width in bytes


class Plan(NamedTuple):
    """Sizes of an exchange: number of chunks, and bits that name a bucket."""

    chunks: int
    bucket_bits: int


def plan(docs: DataFrame) -> Plan:
    """Size chunks and buckets by the bytes of ``text`` in all of ``docs``."""
    size = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    tasks = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    keys = size / 5  # about one a word
    return Plan(max(tasks, math.ceil(size / CHUNK_BYTES)), math.ceil(math.log2(max(tasks, keys / BUCKET_KEYS))))


def chunked(docs: DataFrame, sizes: Plan, *by: str) -> DataFrame:
    """(doc_id, text, row, chunk): ``row`` holds the other columns; rows equal in doc_id and ``by`` share a chunk."""
    others = [F.col(f"`{c}`") for c in docs.columns if c not in ("doc_id", "text")] or [F.lit(True).alias("none")]
    return docs.select(F.col("doc_id").cast("long"), "text", F.struct(*others).alias("row"),
                       F.pmod(F.xxhash64(F.col("doc_id").cast("long"), *by), F.lit(sizes.chunks)).alias("chunk"))


def pack(values: np.ndarray) -> bytes:
    """Unsigned numbers in the width that takes least; those too large for it have all bits set and follow in full."""
    size = lambda width: width * len(values) + 8 * np.count_nonzero(values >= _FULL[width])
    width = min(range(1, 9), key=size)
    large = values >= _FULL[width]
    small = np.where(large, _FULL[width], values).astype("<u8").view(np.uint8).reshape(-1, 8)[:, :width]
    more = values[large].astype("<u8")
    return bytes([width]) + len(more).to_bytes(4, "little") + small.tobytes() + more.tobytes()


def unpack(data: bytes) -> np.ndarray:
    width, large = data[0], int.from_bytes(data[1:5], "little")
    end = len(data) - 8 * large
    out = np.zeros(((end - 5) // width, 8), np.uint8)
    out[:, :width] = np.frombuffer(data[5:end], np.uint8).reshape(-1, width)
    values = out.view("<u8")[:, 0]
    if large:
        values[values == _FULL[width]] = np.frombuffer(data[end:], "<u8")
    return values


def ask(chunk: int, turn: int, keys: np.ndarray, bits: int, sizes: Plan,
        extra: Callable[[slice], bytes]) -> pa.Table:
    """Rows that ask for sorted different ``keys`` of ``bits`` bits; ``extra`` packs what goes with a slice of them."""
    shift = np.uint64(bits - sizes.bucket_bits)
    buckets = keys >> shift
    cuts = [*np.flatnonzero(np.diff(buckets, prepend=~buckets[:1])).tolist(), len(keys)]
    rows = [(b, chunk, turn, pack(np.diff(keys[i:j], prepend=np.uint64(b) << shift)), extra(slice(i, j)))
            for i, j in zip(cuts, cuts[1:]) for b in (int(buckets[i]),)]
    kinds = (pa.int64(), pa.int64(), pa.int64(), pa.binary(), pa.binary())
    return pa.table([pa.array(c, k) for c, k in zip(zip(*rows) if rows else [()] * 5, kinds)],
                    ["bucket", "chunk", "round", "keys", "extra"])


Answer = Callable[[np.ndarray, np.ndarray, list[bytes]], np.ndarray]


def answered(asked: DataFrame, answer: Answer, packed: Callable[[np.ndarray], bytes]) -> DataFrame:
    """Answers to the rows of ``ask``.

    ``answer`` gets a bucket's keys, as numbers 0, 1, ... of the different ones,
    how many rows asked for each, and the extras; it returns a value for each key.
    """
    def of(table: pa.Table) -> pa.Table:
        rows = table.to_pylist()
        keys = [np.cumsum(unpack(r["keys"]), dtype=np.uint64) for r in rows]
        ends = np.cumsum([len(k) for k in keys])
        every = np.concatenate(keys)
        order = np.argsort(every, kind="stable")
        ranked = every[order]
        new = np.ones(len(ranked), bool)
        new[1:] = ranked[1:] != ranked[:-1]
        number = np.empty(len(ranked), np.int64)
        number[order] = np.cumsum(new) - 1
        values = answer(number, np.diff(np.append(np.flatnonzero(new), len(ranked))), [r["extra"] for r in rows])
        return pa.table({"chunk": table["chunk"], "bucket": table["bucket"], "round": table["round"],
                         "answer": pa.array([packed(v) for v in np.split(values, ends[:-1])], pa.binary())})

    return asked.groupBy("round", "bucket").applyInArrow(of, ANSWERED)


def pack_bits(flags: np.ndarray) -> bytes:
    return bytes([-len(flags) % 8]) + np.packbits(flags).tobytes()


def unpack_bits(data: bytes) -> np.ndarray:
    return np.unpackbits(np.frombuffer(data, np.uint8, offset=1), count=8 * (len(data) - 1) - data[0]).astype(bool)


def answers_of(table: pa.Table, turn: int, unpacked: Callable[[bytes], np.ndarray]) -> np.ndarray:
    """A chunk's answers of one round, in the order of its keys."""
    rows = sorted((r["bucket"], r["answer"]) for r in table.to_pylist() if r["round"] == turn)
    return np.concatenate([unpacked(a) for _, a in rows]) if rows else np.zeros(0, np.int64)
