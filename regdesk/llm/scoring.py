"""Stupid-backoff language-model scores of documents against the rest of the corpus.

Every document's n-grams are looked up in count tables partitioned by hash range.
A document's own n-grams are taken off the counts, so it is scored by what the
other documents say; otherwise each text would vouch for itself.
"""

from __future__ import annotations

import zlib
from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from regdesk.llm import exchange
from regdesk.llm.hashing import gram_hashes, inside, word_hashes, words_of

ORDER = 3
BACKOFF = 0.4
KEY_BITS = 64
TOGETHER = 2  # n-grams of up to so many words are looked up at once, longer ones after their parts
WORD = r"[^\x09-\x0D\x20]+"
SCORES = "doc_id long, n_words long, log10_sum double, score double"


def pack_counts(counts: np.ndarray) -> bytes:
    """Counts in a byte each, those from 255 on behind them."""
    large = counts[counts >= 255].astype(np.uint64)
    return (len(large).to_bytes(8, "little") + np.minimum(counts, 255).astype(np.uint8).tobytes()
            + large.tobytes())


def unpack_counts(data: bytes) -> np.ndarray:
    large = int.from_bytes(data[:8], "little")
    counts = np.frombuffer(data[8:len(data) - 8 * large], np.uint8).astype(np.int64)
    counts[counts == 255] = np.frombuffer(data[len(data) - 8 * large:], "<u8")
    return counts


def _squeezed(texts: pa.Array) -> pa.Array:
    """Texts packed for the shuffle, whose own fast codec leaves them half as large again."""
    return pa.array([zlib.compress(t or b"", 1) for t in texts.to_pylist()], pa.binary())


def _runs(new: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each item of a sorted array: the number of its run of equals, and how many are in it."""
    firsts = np.flatnonzero(new)
    sizes = np.diff(np.append(firsts, len(new)))
    return np.repeat(np.arange(len(firsts)), sizes), np.repeat(sizes, sizes)


class _Grams:
    """The n-grams of a chunk's documents, looked up by the words where they start.

    An n-gram is in another document only if both its parts of n - 1 words are. So
    those of more than ``TOGETHER`` words are asked for only where both parts are found
    elsewhere. No count is lost: documents that share an n-gram share its parts.
    """

    def __init__(self, table: pa.Table) -> None:
        self.number, self.ids = table["chunk"][0].as_py(), table["doc_id"]
        self.words = words_of([zlib.decompress(t) for t in table["squeezed"].to_pylist()])
        self.hashes, self.sizes = word_hashes(self.words), np.diff(self.words.firsts)
        self.doc = np.repeat(np.arange(len(self.sizes)), self.sizes)

    def keys(self, n: int, parts: np.ndarray | None) -> tuple[np.ndarray, np.ndarray]:
        """Hashes of the n-grams to ask for, and their places; ``parts``: what ``elsewhere`` gave for n - 1."""
        asked = inside(self.words, n)
        if n > TOGETHER:
            asked &= (parts[:len(asked)] > 0) & (parts[1:len(asked) + 1] > 0)
        at = np.flatnonzero(asked)
        return gram_hashes(self.hashes, n)[at], at

    def ask(self, n: int, parts: np.ndarray | None, sizes: exchange.Plan) -> pa.Table:
        keys = np.sort(self.keys(n, parts)[0])
        new = np.flatnonzero(np.diff(keys, prepend=~keys[:1]))
        times = np.diff(np.append(new, len(keys)))
        return exchange.ask(self.number, n, keys[new], KEY_BITS, sizes, lambda part: pack_counts(times[part]))

    def elsewhere(self, n: int, parts: np.ndarray | None, answers: pa.Table) -> np.ndarray:
        """For each word, how often the n-gram that starts there is found in other documents."""
        keys, at = self.keys(n, parts)
        out = np.zeros(len(self.doc), np.int64)
        if len(keys):
            order = np.argsort(keys, kind="stable")  # equal keys stay in order of document
            keys, at = keys[order], at[order]
            new, doc = np.diff(keys, prepend=~keys[:1]) != 0, self.doc[at]
            totals = exchange.answers_of(answers, n, unpack_counts)
            out[at] = totals[_runs(new)[0]] - _runs(new | (np.diff(doc, prepend=-1) != 0))[1]
        return out


def backoff_scores(docs: DataFrame, order: int = ORDER, backoff: float = BACKOFF) -> DataFrame:
    """``SCORES`` for every row of ``docs`` (doc_id, text): the sum and mean of the words' log10 scores.

    A word scores the share of its context's occurrences that it follows; if the
    n-gram occurs in no other document, ``backoff`` times its score in a context one
    word shorter; at last its share of all words, where an unknown word counts as
    seen once. N-grams are told apart by 64-bit hashes. Texts without words have a
    null score; rows of one doc_id are documents of their own.
    """
    sizes = exchange.plan(docs)
    all_words = docs.agg(F.sum(F.regexp_count("text", F.lit(WORD)))).first()[0] or 1
    # Texts and answers are dealt alike, so that each is shuffled once however many steps read it.
    tasks = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    squeezed = F.arrow_udf(_squeezed, "binary")(F.col("text").cast("binary")).alias("squeezed")
    dealt = exchange.chunked(docs.select("doc_id", "text"), sizes, "text").select("doc_id", squeezed, "chunk")
    chunks = dealt.repartition(tasks, "chunk").groupBy("chunk")

    def total(key: np.ndarray, asked: np.ndarray, counts: list[bytes]) -> np.ndarray:
        return np.bincount(key, np.concatenate([unpack_counts(c) for c in counts]), len(asked)).astype(np.int64)[key]

    def totals(asked: DataFrame) -> DataFrame:
        return exchange.answered(asked, total, pack_counts).repartition(tasks, "chunk")

    def first(table: pa.Table) -> pa.Table:
        grams = _Grams(table)
        return pa.concat_tables([grams.ask(n, None, sizes) for n in range(1, min(order, TOGETHER) + 1)])

    def longer(n: int) -> Callable[[pa.Table, pa.Table], pa.Table]:
        def ask(table: pa.Table, answers: pa.Table) -> pa.Table:
            grams, parts = _Grams(table), None
            for m in range(TOGETHER, n):
                parts = grams.elsewhere(m, parts, answers)
            return grams.ask(n, parts, sizes)

        return ask

    def score(table: pa.Table, answers: pa.Table) -> pa.Table:
        grams, seen = _Grams(table), {0: None}
        for n in range(1, order + 1):
            seen[n] = grams.elsewhere(n, seen[n - 1], answers)
        place = np.arange(len(grams.doc)) - grams.words.firsts[grams.doc]
        value = np.maximum(seen[1], 1) / all_words
        for n in range(2, order + 1):
            # The n-gram that ends at a word starts n - 1 words before it, as does its context.
            start = np.maximum(np.arange(len(value)) - n + 1, 0)
            whole, context = seen[n][start], np.maximum(seen[n - 1][start], 1)
            deep = place >= n - 1
            value = np.where(deep & (whole > 0), whole / context, np.where(deep, backoff * value, value))
        sums = np.bincount(grams.doc, np.log10(value), len(grams.sizes)) if len(value) else np.zeros(len(grams.sizes))
        means = [s / n if n else None for s, n in zip(sums.tolist(), grams.sizes.tolist())]
        return pa.table({"doc_id": grams.ids, "n_words": grams.sizes, "log10_sum": sums,
                         "score": pa.array(means, pa.float64())})

    answers = totals(chunks.applyInArrow(first, exchange.ASKED))
    for n in range(TOGETHER + 1, order + 1):
        asked = chunks.cogroup(answers.groupBy("chunk")).applyInArrow(longer(n), exchange.ASKED)
        answers = answers.union(totals(asked))
    return chunks.cogroup(answers.groupBy("chunk")).applyInArrow(score, SCORES)
