"""Ranked search: the best documents for each of a set of query texts, with exact scores.

A term is a run of letters and digits (any character outside ASCII counts as a
letter), A-Z taken as a-z. A document's score for a query sums ``weight x impact``
over the query's terms: the weight grows with a term's rarity, the impact with its
occurrences in the document against the document's length.

Documents are searched where they lie, in shares that fit in memory. Within a share
every term has a posting list, which is cut into blocks of documents that resemble
each other. A block keeps the greatest impact that any of its documents has for each
term. The sum that those greatest impacts give is at least every score in the block,
so a block whose sum stays below a query's ``k`` best scores so far is left out, and
nothing else is. Rare terms come first: they fill the best places early, and by the
time the long lists come few terms are left that could lift a new document.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Row, Window
from pyspark.sql import functions as F

from regdesk.llm.hashing import PLAIN, Words, runs, utf8, word_hashes, words_of
from regdesk.session import work_folder

COUNTED = "doc_id long, size long, terms array<int>, counts array<int>"
FOUND = "query int, item_id long, doc_id long, score long"
RANKED = "item_id long, rank int, doc_id long, score long"
# Stands for a missing doc_id while documents are ranked.
NO_ID = -(1 << 63)

# Queries answered in one pass over the documents, and bytes of their texts.
QUERIES, QUERY_BYTES = 200, 1 << 18
# Documents x terms held at once by a task, documents in a block, and numbers that stand for a document's content.
CELLS, BLOCK, TRAITS = 1 << 24, 64, 16


class Weighted(NamedTuple):
    """Queries ready to be answered; terms are numbered from the rarest on."""

    items: list[int]
    number: np.ndarray  # of each term, by its place in the vocabulary
    weights: np.ndarray  # terms x queries: weight times the term's occurrences in the query
    documents: int
    words: int
    cells: int
    block: int


def _terms(texts: list[str | None]) -> Words:
    return words_of([utf8(t).translate(PLAIN) for t in texts])


def _per_text(words: Words, vocabulary: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(text, term, occurrences) for the terms of the sorted hashes ``vocabulary``, ordered by text and term."""
    hashes = word_hashes(words)
    place = np.minimum(np.searchsorted(vocabulary, hashes), len(vocabulary) - 1)
    known = vocabulary[place] == hashes
    text = np.repeat(np.arange(len(words.firsts) - 1), np.diff(words.firsts))
    keys, counts = np.unique(text[known] * len(vocabulary) + place[known], return_counts=True)
    return keys // len(vocabulary), keys % len(vocabulary), counts


def _count_terms(docs: DataFrame, vocabulary: np.ndarray) -> DataFrame:
    """Length of every document and how often it holds each term of the vocabulary."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = batch.column("text")
            for a, b in runs(pc.fill_null(pc.binary_length(texts), 0).to_pylist()):
                words = _terms(texts[a:b].to_pylist())
                text, term, counts = _per_text(words, vocabulary)
                cuts = pa.array(np.searchsorted(text, np.arange(b - a + 1)).astype(np.int32))
                yield pa.RecordBatch.from_arrays([
                    batch.column("doc_id")[a:b], pa.array(np.diff(words.firsts).astype(np.int64)),
                    pa.ListArray.from_arrays(cuts, pa.array(term.astype(np.int32))),
                    pa.ListArray.from_arrays(cuts, pa.array(counts.astype(np.int32)))],
                    ["doc_id", "size", "terms", "counts"])

    return docs.select(F.coalesce(F.col("doc_id").cast("long"), F.lit(NO_ID)).alias("doc_id"), "text").mapInArrow(
        count, COUNTED)


class _Share:
    """Documents held at once: their impacts by term, and posting lists cut into blocks."""

    def __init__(self, asked: Weighted, sizes: np.ndarray, docs: np.ndarray, terms: np.ndarray, counts: np.ndarray):
        # Python's own numbers: the product outgrows 64 bits for long texts in a large corpus.
        length = (sizes.astype(object) * (75 * asked.documents) // asked.words).astype(np.int64) + 25
        self.block, self.impacts = asked.block, np.zeros((len(sizes), len(asked.weights)), np.float32)  # below 2^20, so exact
        self.impacts[docs, terms] = 10**9 * counts // (1000 * counts + 8 * length[docs])
        traits = self.impacts @ np.random.default_rng(0).standard_normal((len(asked.weights), TRAITS), np.float32)
        self.traits = traits / np.maximum(np.linalg.norm(traits, axis=1, keepdims=True), 1e-9)
        by_term = np.argsort(terms, kind="stable")
        self.terms, starts = np.unique(terms[by_term], return_index=True)
        self.lists = np.split(docs[by_term], starts[1:])

    def blocks(self, docs: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """A posting list ordered by likeness to documents picked evenly from it, and the start of each block."""
        nearest = (self.traits[docs] @ self.traits[docs[::self.block]].T).argmax(axis=1)
        order = np.argsort(nearest, kind="stable")
        return docs[order], np.unique(nearest[order], return_index=True)[1]


class _Best:
    """The ``k`` best documents of each query so far."""

    def __init__(self, asked: Weighted, k: int):
        self.asked, self.k, count = asked, k, len(asked.items)
        self.scores, self.ids = [np.zeros(0, np.int64)] * count, [np.zeros(0, np.int64)] * count
        self.least = np.ones(count)  # what a document must score to be taken
        self.columns = [np.flatnonzero(w) for w in asked.weights.T]
        self.askers = [np.flatnonzero(w) for w in asked.weights]

    def offer(self, query: int, ids: np.ndarray, scores: np.ndarray) -> None:
        good = scores >= self.least[query]
        if good.any():
            scores = np.concatenate([self.scores[query], scores[good].astype(np.int64)])
            ids = np.concatenate([self.ids[query], ids[good]])
            order = np.lexsort((ids, -scores))[:self.k]
            self.scores[query], self.ids[query] = scores[order], ids[order]
            if len(order) == self.k:
                self.least[query] = scores[order[-1]]

    def search(self, share: _Share, ids: np.ndarray) -> None:
        weights, impacts = self.asked.weights, share.impacts
        # The most that terms from each one on can add for any document here.
        rest = np.cumsum((impacts.max(axis=0)[:, None] * weights)[::-1], axis=0)[::-1]
        seen = np.zeros((len(self.least), len(ids)), bool)
        for term, docs in zip(share.terms.tolist(), share.lists):
            askers = self.askers[term]
            askers = askers[rest[term, askers] >= self.least[askers]]
            if not len(askers):
                continue
            docs, starts = share.blocks(docs)
            # Documents with an earlier term of the query were judged there, so only later terms count.
            tops = np.maximum.reduceat(impacts[docs, term:], starts, axis=0)
            hopeful = tops.astype(float) @ weights[term:, askers] >= self.least[askers]
            sizes = np.diff(np.append(starts, len(docs)))
            for at in np.flatnonzero(hopeful.any(axis=0)).tolist():
                query = int(askers[at])
                left = docs[np.repeat(hopeful[:, at], sizes)]
                left = left[~seen[query, left]]
                columns = self.columns[query]
                self.offer(query, ids[left], impacts[left[:, None], columns].astype(float) @ weights[columns, query])
            seen[askers[:, None], docs] = True


def _search_all(counted: DataFrame, asked: Weighted, k: int) -> DataFrame:
    """The best documents of each query within each task's rows."""
    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        best, most = _Best(asked, k), max(1, asked.cells // len(asked.weights))
        for batch in batches:
            for start in range(0, len(batch), most):
                part = batch.slice(start, most)
                terms, counts = (part.column(c).flatten().to_numpy(zero_copy_only=False) for c in ("terms", "counts"))
                docs = np.repeat(np.arange(len(part)), pc.list_value_length(part.column("terms")).to_numpy())
                share = _Share(asked, part.column("size").to_numpy(), docs, asked.number[terms], counts.astype(np.int64))
                best.search(share, part.column("doc_id").to_numpy())
        found = [len(s) for s in best.scores]
        yield pa.RecordBatch.from_arrays([
            pa.array(np.repeat(np.arange(len(found), dtype=np.int32), found)),
            pa.array([item for item, n in zip(asked.items, found) for _ in range(n)], pa.int64()),
            pa.array(np.concatenate(best.ids)), pa.array(np.concatenate(best.scores))],
            ["query", "item_id", "doc_id", "score"])

    return counted.mapInArrow(find, FOUND)


def _answer(docs: DataFrame, queries: list[Row], k: int, path: str, cells: int, block: int) -> DataFrame | None:
    words = _terms([q.text for q in queries])
    vocabulary = np.unique(word_hashes(words))
    if not len(vocabulary):
        return None
    _count_terms(docs, vocabulary).write.parquet(path)
    counted = docs.sparkSession.read.schema(COUNTED).parquet(path)
    total = counted.agg(F.count_if(F.col("size") > 0).alias("documents"), F.sum("size").alias("words")).first()
    holders = np.zeros(len(vocabulary), np.int64)
    for term, count in counted.select(F.explode("terms").alias("term")).groupBy("term").count().collect():
        holders[term] = count
    if not holders.any():
        return None
    order = np.argsort(holders, kind="stable")
    number = np.empty(len(order), np.int64)
    number[order] = np.arange(len(order))
    query, term, times = _per_text(words, vocabulary)
    weights = np.zeros((len(order), len(queries)))
    rarity = np.array([math.floor(1000 * math.log((2 * total.documents + 2) / (2 * n + 1))) for n in holders.tolist()])
    weights[number[term], query] = rarity[term] * times
    asked = Weighted([q.item_id for q in queries], number, weights, total.documents, total.words, cells, block)
    return _search_all(counted, asked, k)


def search(docs: DataFrame, queries: DataFrame, k: int = 10, cells: int = CELLS, block: int = BLOCK) -> DataFrame:
    """(item_id, rank, doc_id, score): the ``k`` best of ``docs`` for each text of ``queries`` (item_id, text).

    Scores are above 0; equal ones are ranked by doc_id, a missing one first. Texts
    that are null or hold no term find nothing and are not found. A document given
    twice is ranked twice; a query given twice is answered once, while different texts
    under one item_id are ranked apart. Queries are taken in groups of about
    ``QUERIES``, with one pass over the documents for each group. Terms are compared by
    64-bit hash. A task holds ``cells`` numbers at once; ``block`` is the size of a block.
    """
    spark, folder = docs.sparkSession, work_folder(docs.sparkSession, "search")
    asked = queries.where("text is not null").select(F.col("item_id").cast("long"), "text").distinct()
    size = asked.agg(F.count("*"), F.coalesce(F.sum(F.octet_length("text")), F.lit(0))).first()
    groups = max(1, math.ceil(size[0] / QUERIES), math.ceil(size[1] / QUERY_BYTES))
    best = spark.createDataFrame([], RANKED)
    for group in range(groups):
        some = asked.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(groups)) == group).collect()
        found = _answer(docs, some, k, f"{folder}/{group}", cells, block) if some else None
        if found is not None:
            best = best.unionByName(_ranked(found, k))
    return best


def _ranked(found: DataFrame, k: int) -> DataFrame:
    """The ``k`` best of every query, first within shares of the tasks, so that no group grows with the corpus alone."""
    order = [F.col("score").desc(), "doc_id"]
    shares = found.withColumn("share", F.spark_partition_id() % 1024)
    few = shares.withColumn("rank", F.row_number().over(Window.partitionBy("query", "share").orderBy(*order))).where(
        F.col("rank") <= k)
    ranked = few.withColumn("rank", F.row_number().over(Window.partitionBy("query").orderBy(*order)))
    return ranked.where(F.col("rank") <= k).select(
        "item_id", "rank", F.nullif("doc_id", F.lit(NO_ID)).alias("doc_id"), "score")
