"""Near-duplicate documents by SimHash fingerprints.

Fingerprints within ``max_bits`` of each other differ in at most that many of
``blocks`` blocks, so they agree on all the others. Joining on every choice of
agreeing blocks finds each such pair; the exact bit distance decides.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce
from itertools import combinations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from regdesk.llm.components import components
from regdesk.llm.hashing import LOWER, bit_votes, runs, utf8, words_of, xxh64
from regdesk.session import work_folder

BITS = 64


def simhash(texts: list[str | None], shingle: int = 3, seed: int = 42) -> np.ndarray:
    """SimHash of the word shingles of each text, as signed 64-bit numbers; 0 without words.

    A shingle is ``shingle`` words joined by single spaces, hashed by XXH64.
    Letters A-Z count as a-z. A text of fewer words than a shingle is one shingle.
    """
    words = words_of([utf8(t) for t in texts])
    size, counts = words.ends - words.starts, np.diff(words.firsts)
    after = np.zeros(len(words.text), bool)
    after[words.ends] = True
    plain = np.where(after, np.uint8(32), LOWER[words.text])
    solid = np.zeros(len(words.text) + 1, np.int8)
    solid[words.starts] = 1
    solid[words.ends] -= 1
    line = np.concatenate([plain[np.cumsum(solid[:-1], dtype=np.int8).astype(bool) | after], np.zeros(16, np.uint8)])
    ends = np.cumsum(size + 1) - 1
    per_text = np.where(counts > 0, np.maximum(counts - shingle + 1, 1), 0)
    bounds = np.concatenate([[0], np.cumsum(per_text)])
    first = np.arange(bounds[-1]) + np.repeat(words.firsts[:-1] - bounds[:-1], per_text)
    last = first + np.repeat(np.minimum(counts, shingle) - 1, per_text)
    begin = (ends - size)[first]
    out, some = np.zeros(len(texts), np.int64), np.flatnonzero(per_text)
    if len(some):
        hashes = xxh64(line, begin, ends[last] - begin, seed)
        votes = bit_votes(hashes, np.append(bounds[some], bounds[-1]))
        out[some] = np.packbits(2 * votes > per_text[some, None], axis=1, bitorder="little").view("<i8")[:, 0]
    return out


def fingerprints(docs: DataFrame, shingle: int = 3) -> DataFrame:
    """(doc_id, fingerprint long) for every row of ``docs``."""
    def of(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = batch.column("text")
            for a, b in runs(pc.fill_null(pc.binary_length(texts), 0).to_pylist()):
                marks = simhash(texts[a:b].to_pylist(), shingle)
                yield pa.RecordBatch.from_arrays([batch.column("doc_id")[a:b], pa.array(marks)],
                                                 ["doc_id", "fingerprint"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(of, "doc_id long, fingerprint long")


def block_masks(max_bits: int, blocks: int) -> list[int]:
    """For each choice of ``max_bits`` blocks that may differ, a mask of the others (signed)."""
    edges = [BITS * i // blocks for i in range(blocks + 1)]
    block = [(1 << b) - (1 << a) for a, b in zip(edges, edges[1:])]
    masks = ((1 << BITS) - 1 - sum(block[i] for i in free) for free in combinations(range(blocks), max_bits))
    return [m - (1 << BITS) if m >> (BITS - 1) else m for m in masks]


def close_pairs(marks: DataFrame, max_bits: int, blocks: int) -> DataFrame:
    """(x, y) ids of ``marks`` (id, fingerprint; fingerprints distinct) that differ in ``max_bits`` at most.

    Each pair comes once: from the first choice of blocks on which it agrees.
    """
    masks = block_masks(max_bits, blocks)
    keyed = marks.select("id", "fingerprint", F.explode(F.array(*(
        F.struct(F.lit(i).alias("t"), F.col("fingerprint").bitwiseAND(F.lit(m)).alias("key"))
        for i, m in enumerate(masks)))).alias("k")).select("id", "fingerprint", "k.t", "k.key")
    a, b = keyed.alias("a"), keyed.alias("b")
    differs = F.col("a.fingerprint").bitwiseXOR(F.col("b.fingerprint"))

    def first_table() -> Column:
        found = [F.when(differs.bitwiseAND(F.lit(m)) == 0, F.lit(i)) for i, m in enumerate(masks)]
        return F.coalesce(*found)

    met = reduce(lambda p, q: p & q, [
        F.col("a.t") == F.col("b.t"), F.col("a.key") == F.col("b.key"), F.col("a.fingerprint") < F.col("b.fingerprint"),
        F.bit_count(differs) <= max_bits, first_table() == F.col("a.t")])
    return a.join(b, met).select(F.col("a.id").alias("x"), F.col("b.id").alias("y"))


def near_duplicates(docs: DataFrame, shingle: int = 3, max_bits: int = 2, blocks: int = 6) -> DataFrame:
    """(doc_id, fingerprint long, component_id) for every row of ``docs``.

    Documents whose fingerprints differ in at most ``max_bits`` bits are linked;
    ``component_id`` is the smallest doc_id reachable by links. Equal
    fingerprints meet in one row before any join, so copies cost nothing. Texts
    without words (null, empty) share fingerprint 0 and are linked like any
    other. Repeated rows come back as often as they were given.
    """
    spark, folder = docs.sparkSession, work_folder(docs.sparkSession, "simhash")
    fingerprints(docs, shingle).write.parquet(f"{folder}/all")
    every = spark.read.schema("doc_id long, fingerprint long").parquet(f"{folder}/all")
    marks = every.groupBy("fingerprint").agg(F.min("doc_id").alias("id"))
    linked = components(close_pairs(marks, max_bits, blocks))
    groups = marks.join(linked, marks["id"] == linked["node"], "left").select(
        "fingerprint", F.coalesce("component", "id").alias("component_id"))
    return every.join(groups, "fingerprint").select("doc_id", "fingerprint", "component_id")


def near_duplicate_report(docs: DataFrame) -> DataFrame:
    """One row per document: fingerprint in hexadecimal and component."""
    return near_duplicates(docs).select(
        "doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")


def first_of_each_group(docs: DataFrame) -> DataFrame:
    """``docs`` without the documents that have a near copy of smaller doc_id in their group.

    A document without a doc_id cannot be named as a copy, so it stays.
    """
    groups = near_duplicates(docs)
    kept = groups.where("doc_id = component_id").select("doc_id").distinct()
    return docs.join(kept, "doc_id", "left_semi").union(docs.where(F.col("doc_id").isNull()))
