"""Removing passages that repeat an earlier one, word by word.

Each document is cut into reference blocks of ten words, end to end. Any repeat of
twenty words holds a whole block of the earlier text, so a window of ten words that
equals no block elsewhere starts no repeat. All windows of ten words are probed
against the blocks; around the hits, windows of twenty words are looked up for an
earlier start, and overlapping ones merge to the longest exact repeats.

Windows are compared by 64-bit hashes: among n windows, about n * n / 2**65 are
taken for another.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from regdesk.llm import exchange
from regdesk.llm.hashing import gram_hashes, inside, utf8, word_hashes, words_of

BLOCK, WINDOW = 10, 20
PROBE_BITS = 48
SPANS = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))
FOUND = "doc_id long, n_words long, removed array<struct<start:long,end:long>>, text string"
BLOCKS, STARTS = 1, 2


class _Chunk:
    """A chunk's documents in order of doc_id (then text) and the hashes of their windows."""

    def __init__(self, table: pa.Table) -> None:
        table = table.sort_by([("doc_id", "ascending"), ("text", "ascending")])
        self.rows = table["row"]
        self.number, self.ids, self.strings = table["chunk"][0].as_py(), table["doc_id"], table["text"].to_pylist()
        self.texts = [utf8(t) for t in self.strings]
        self.words = words_of(self.texts)
        self.doc = np.repeat(np.arange(len(self.texts)), np.diff(self.words.firsts))
        hashes = word_hashes(self.words)
        self.short = gram_hashes(hashes, BLOCK) >> np.uint64(64 - PROBE_BITS)
        self.long = gram_hashes(hashes, WINDOW)
        self.whole = np.flatnonzero(inside(self.words, BLOCK))

    def probes(self) -> tuple[np.ndarray, np.ndarray]:
        """Different keys of the short windows; 1 for a key of a block, plus 2 for one met twice here."""
        block = (self.whole - self.words.firsts[self.doc[self.whole]]) % BLOCK == 0
        marked = np.sort((self.short[self.whole] << np.uint64(1)) | block)
        keys = marked >> np.uint64(1)
        new = np.flatnonzero(np.diff(keys, prepend=~keys[:1]))
        blocks = marked[np.append(new[1:], len(keys)) - 1] & np.uint64(1) if len(new) else marked
        return keys[new], blocks + 2 * (np.diff(np.append(new, len(keys))) > 1).astype(np.uint64)

    def candidates(self, answers: pa.Table) -> np.ndarray:
        """Starts of the long windows that hold a short one found elsewhere too."""
        found = self.probes()[0][exchange.answers_of(answers, BLOCKS, exchange.unpack_bits).astype(bool)]
        hits = np.zeros(len(self.short) + 1, np.int64)
        if len(found) and len(self.long):
            at = np.minimum(np.searchsorted(found, self.short[self.whole]), len(found) - 1)
            hits[self.whole + 1] = found[at] == self.short[self.whole]
        seen = np.cumsum(hits)
        held = seen[WINDOW - BLOCK + 1:] - seen[:len(seen) - (WINDOW - BLOCK + 1)]
        return np.flatnonzero((held[:len(self.long)] > 0) & inside(self.words, WINDOW))

    def firsts(self, at: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Different keys of the long windows ``at``, sorted, and where each starts first."""
        order = np.argsort(self.long[at], kind="stable")
        keys = self.long[at][order]
        new = np.flatnonzero(np.diff(keys, prepend=~keys[:1]))
        return keys[new], at[order[new]]


    def without_repeats(self, answers: pa.Table) -> pa.Table:
        at = self.candidates(answers)
        starts = self.firsts(at)[1]
        edges = np.zeros(len(self.doc) + 1, np.int64)
        earlier = exchange.answers_of(answers, STARTS, exchange.unpack_bits).astype(bool)
        again = np.setdiff1d(at, starts[~earlier], assume_unique=True)
        edges[again] += 1
        edges[again + WINDOW] -= 1
        gone = np.cumsum(edges[:-1]) > 0
        # A run of removed words ends where a kept word or the next document begins.
        new = np.ones(len(gone) + 1, bool)
        new[1:-1] = gone[1:] != gone[:-1]
        new[self.words.firsts] = True
        bounds = np.flatnonzero(new)
        runs = np.stack([bounds[:-1], bounds[1:]], axis=1)[gone[bounds[:-1]]]
        parts = np.searchsorted(runs[:, 0], self.words.firsts).tolist()
        begins = np.cumsum([0, *(len(t) + 1 for t in self.texts)]).tolist()
        spans, left = [], []
        for i, text in enumerate(self.strings):
            own = runs[parts[i]:parts[i + 1]]
            first, last = self.words.firsts[i:i + 2].tolist()
            spans.append([{"start": a, "end": b} for a, b in (own - first).tolist()])
            left.append(text if not len(own) else
                        _cut(self.texts[i], self.words.starts[first:last] - begins[i], own - first))
        return pa.table({"doc_id": self.ids, "n_words": np.diff(self.words.firsts), "removed": pa.array(spans, SPANS),
                         "text": pa.array(left, pa.string()), "row": self.rows})


def _cut(text: bytes, words: np.ndarray, spans: np.ndarray) -> str:
    """``text`` without the words in ``spans``, and without the white space after them."""
    kept, at = [], 0
    for start, end in spans.tolist():
        kept.append(text[at:words[start]])
        at = int(words[end]) if end < len(words) else len(text)
    return b"".join([*kept, text[at:]]).decode("utf-8", "surrogatepass")


def remove_repeats(docs: DataFrame) -> DataFrame:
    """``FOUND`` for every row of ``docs`` (doc_id, text), with its other columns in the struct ``row``.

    A word goes if a window of ``WINDOW`` words that covers it starts earlier too:
    in a document of smaller doc_id, or before in the same one. All windows are
    judged on the texts as given. ``removed`` lists runs of removed words (from,
    to), ``text`` is what is left. A null text stays null; rows of one doc_id count
    as one after another, in order of text.
    """
    sizes = exchange.plan(docs)
    dealt = exchange.chunked(docs, sizes)
    base = np.uint64(1 << 63)

    def probe(table: pa.Table) -> pa.Table:
        chunk = _Chunk(table)
        keys, marks = chunk.probes()
        return exchange.ask(chunk.number, BLOCKS, keys, PROBE_BITS, sizes, lambda part: exchange.pack(marks[part]))

    def meets_block(key: np.ndarray, asked: np.ndarray, marks: list[bytes]) -> np.ndarray:
        mark = np.concatenate([exchange.unpack(m) for m in marks])
        block, twice = np.zeros(len(asked), bool), asked > 1
        block[key[mark & np.uint64(1) > 0]] = True
        twice[key[mark & np.uint64(2) > 0]] = True
        return (block & twice)[key]

    def extend(table: pa.Table, answers: pa.Table) -> pa.Table:
        chunk = _Chunk(table)
        keys, starts = chunk.firsts(chunk.candidates(answers))
        ids = pc.fill_null(chunk.ids, -(1 << 63)).to_numpy().astype(np.int64).view(np.uint64) ^ base
        low, owner = ids.min(), ids[chunk.doc[starts]]
        return exchange.ask(chunk.number, STARTS, keys, 64, sizes,
                            lambda part: int(low).to_bytes(8, "little") + exchange.pack(owner[part] - low))

    def starts_earlier(key: np.ndarray, asked: np.ndarray, owners: list[bytes]) -> np.ndarray:
        owner = np.concatenate([exchange.unpack(o[8:]) + np.uint64(int.from_bytes(o[:8], "little")) for o in owners])
        first = np.full(len(asked), ~np.uint64(0))
        np.minimum.at(first, key, owner)
        return owner > first[key]

    def remove(table: pa.Table, answers: pa.Table) -> pa.Table:
        return _Chunk(table).without_repeats(answers)

    chunks = dealt.groupBy("chunk")
    hits = exchange.answered(chunks.applyInArrow(probe, exchange.ASKED), meets_block, exchange.pack_bits)
    asked = chunks.cogroup(hits.groupBy("chunk")).applyInArrow(extend, exchange.ASKED)
    earlier = exchange.answered(asked, starts_earlier, exchange.pack_bits)
    return chunks.cogroup(hits.union(earlier).groupBy("chunk")).applyInArrow(
        remove, StructType.fromDDL(FOUND).add(dealt.schema["row"]))


def repeat_report(docs: DataFrame) -> DataFrame:
    """One row per document: words, removed words, and the SHA-256 of the kept words joined by single spaces."""
    spaces = F.lit(" \t\n\x0b\x0c\r")
    left = F.regexp_replace(F.btrim(F.coalesce("text", F.lit("")), spaces), r"[\x20\x09-\x0D]+", " ")
    return remove_repeats(docs.select("doc_id", "text")).select(
        "doc_id", "n_words", F.expr("aggregate(removed, 0L, (n, r) -> n + r.end - r.start)").alias("n_removed"),
        F.sha2(left, 256).alias("kept_sha256"))


def without_repeats(docs: DataFrame) -> DataFrame:
    """``docs`` with repeated passages cut from ``text``; every row stays."""
    left = remove_repeats(docs)
    return left.select(*(F.col(c if c in ("doc_id", "text") else f"row.`{c}`") for c in docs.columns))
