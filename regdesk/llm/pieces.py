"""Encoding text into SentencePiece ids, and back.

An Aho-Corasick automaton over the vocabulary finds every piece that ends at each
character in one pass; each one found relaxes the best score of reaching that
character, so the best segmentation is known at the end of the text. Words repeat,
so each distinct word is segmented once and remembered, up to a bound in bytes. Texts are
taken in slices of half a megabyte, and ids are kept as 32-bit numbers throughout.
"""

from __future__ import annotations

import math
import re
from array import array
from collections.abc import Callable, Iterator

import ahocorasick
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from regdesk.llm.hashing import runs

SPACE = "▁"
# Bytes of words and ids remembered by a task, with what Python needs for an entry.
REMEMBERED, ENTRY = 64 << 20, 200
UNKNOWN_PENALTY = 10.0
MODEL_SPACE = re.compile(f"{SPACE}*[^{SPACE}]+|{SPACE}+")


class Pieces:
    """The vocabulary of a SentencePiece model file as an automaton.

    A unigram model's scores are log-probabilities and are used as they are. A merge
    model has only ranks for scores; a piece of rank r then scores -log(r + 2), its
    log-probability by Zipf's law but for a constant.
    """

    def __init__(self, model_file: str) -> None:
        self.model = sentencepiece.SentencePieceProcessor(model_file=model_file)
        ids = range(self.model.get_piece_size())
        special = lambda i: (self.model.is_control(i) or self.model.is_unknown(i) or self.model.is_byte(i)
                             or self.model.is_unused(i))
        plain = [(i, self.model.id_to_piece(i), self.model.get_score(i)) for i in ids if not special(i)]
        if all(score == int(score) for _, _, score in plain):
            plain = [(i, piece, -math.log(rank + 2)) for rank, (i, piece, _) in
                     enumerate(sorted(plain, key=lambda p: -p[2]))]
        self.automaton = ahocorasick.Automaton()
        for i, piece, score in plain:
            self.automaton.add_word(piece, (len(piece), i, score))
        self.automaton.make_automaton()
        self.unknown = min(score for _, _, score in plain) - UNKNOWN_PENALTY
        self.bytes = {self.model.id_to_piece(i): i for i in ids if self.model.is_byte(i)}
        # Pieces that hold a space after another character would cross word borders.
        self.by_word = not any(SPACE in piece.lstrip(SPACE) for _, piece, _ in plain)
        self.known: dict[str, bytes] = {}
        self.held = 0
        self.single = {piece for _, piece, _ in plain if len(piece) == 1}
        self.sizes = {i: len(piece) for i, piece, _ in plain}

    def _fallback(self, char: str) -> list[int]:
        if not self.bytes:
            return [self.model.unk_id()]
        return [self.bytes[f"<0x{b:02X}>"] for b in char.encode("utf-8", "replace")]

    def segment(self, text: str) -> list[int]:
        """Ids of the best-scoring pieces that make up ``text``; the longest last piece wins a tie."""
        if not self.single.issuperset(text):
            return self._segment_with_unknown(text)
        n = len(text)
        best, taken = [0.0] + [-math.inf] * n, [0] * (n + 1)
        for last, (size, i, score) in self.automaton.iter(text):
            total = best[last + 1 - size] + score
            if total > best[last + 1]:
                best[last + 1], taken[last + 1] = total, i
        out = []
        while n:
            out.append(taken[n])
            n -= self.sizes[taken[n]]
        return out[::-1]

    def _segment_with_unknown(self, text: str) -> list[int]:
        """As ``segment``, for a text with characters that no piece covers alone."""
        n = len(text)
        best, came, taken = [0.0] + [-math.inf] * n, [0] * (n + 1), [-1] * (n + 1)
        reached = 0

        def unknown(upto: int) -> None:
            """Characters that no piece of one character covers may stand for themselves."""
            for end in range(reached + 1, upto + 1):
                if best[end - 1] + self.unknown > best[end]:
                    best[end], came[end], taken[end] = best[end - 1] + self.unknown, end - 1, -1

        for last, (size, i, score) in self.automaton.iter(text):
            end = last + 1
            if end - 1 > reached:
                unknown(end - 1)
                reached = end - 1
            if (total := best[end - size] + score) > best[end]:
                best[end], came[end], taken[end] = total, end - size, i
        unknown(n)
        out: list[list[int]] = []
        while n:
            out.append([taken[n]] if taken[n] >= 0 else self._fallback(text[came[n]:n]))
            n = came[n]
        return [i for part in reversed(out) for i in part]

    def encode(self, text: str) -> bytes:
        """Ids of a text, as 32-bit numbers one after another."""
        plain = self.model.normalize(text)
        words = MODEL_SPACE.findall(plain) if self.by_word else [plain]
        if self.held > REMEMBERED:
            self.known.clear()
            self.held = 0
        once = {}  # long words, not worth remembering
        for word in set(words).difference(self.known):
            ids = array("i", self.segment(word)).tobytes()
            if len(word) < 64:
                self.known[word] = ids
                self.held += ENTRY + len(word) + len(ids)
            else:
                once[word] = ids
        if once:
            return b"".join([once.get(word) or self.known[word] for word in words])
        return b"".join(map(self.known.__getitem__, words))


def _slices(batches: Iterator[pa.RecordBatch], size: Callable[[pa.RecordBatch], pa.Array]) -> Iterator[pa.RecordBatch]:
    """Batches cut into slices of half a megabyte, or one larger row."""
    for batch in batches:
        for a, b in runs(pc.fill_null(size(batch), 0).to_pylist()):
            yield batch.slice(a, b - a)


def encode(docs: DataFrame, model_file: str) -> DataFrame:
    """(doc_id, ids) for every row of ``docs`` (doc_id, text); a null text has null ids, an empty one none.

    ``model_file`` must be readable under the same path on every executor.
    """
    def of(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pieces = Pieces(model_file)
        for batch in _slices(batches, lambda b: pc.binary_length(b.column("text"))):
            texts = batch.column("text")
            found = [b"" if t is None else pieces.encode(t) for t in texts.to_pylist()]
            cuts = np.cumsum([0, *(len(ids) // 4 for ids in found)], dtype=np.int32)
            ids = pa.ListArray.from_arrays(pa.array(cuts), pa.array(np.frombuffer(b"".join(found), np.int32)),
                                           mask=texts.is_null())
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), ids], ["doc_id", "ids"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(of, "doc_id long, ids array<int>")


def texts_of(model: sentencepiece.SentencePieceProcessor, ids: pa.ListArray) -> list[str | None]:
    """The text of each list of ids. Lists are cut from one numpy array: Arrow would make an object of its own for each id."""
    cuts, numbers = ids.offsets.to_pylist(), ids.values.to_numpy()
    return [model.decode(numbers[a:b].tolist()) if valid else None
            for a, b, valid in zip(cuts, cuts[1:], ids.is_valid().to_pylist())]


def decode(encoded: DataFrame, model_file: str) -> DataFrame:
    """``encoded`` (doc_id, ids) with ``text``, the normalised text that the ids stand for."""
    def of(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = sentencepiece.SentencePieceProcessor(model_file=model_file)
        for batch in _slices(batches, lambda b: pc.multiply(pc.list_value_length(b.column("ids")), 4)):
            texts = pa.array(texts_of(model, batch.column("ids")), pa.string())
            yield pa.RecordBatch.from_arrays([*batch.columns, texts], ["doc_id", "ids", "text"])

    return encoded.select(F.col("doc_id").cast("long"), "ids").mapInArrow(of, "doc_id long, ids array<int>, text string")
