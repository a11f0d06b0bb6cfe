"""Language of a text, word by word, by a linear-chain conditional random field.

Each word scores each language by its first and last bytes, its byte trigrams and
whether it is in the lexicon of frequent words; learned transitions say how likely
the language is to change between words. Forward-backward gives every word a
probability per language; a document has the language with the largest mean.
The model is fitted on a bounded sample of labelled documents, spliced together so
that it sees changes of language.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from regdesk.llm.hashing import LOWER, Words, runs, utf8, word_hashes, words_of

UNKNOWN = "und"
AFFIX = 4
SLOTS = 1 << 16
_U = np.uint64


class Model(NamedTuple):
    """``weights``: a row of language scores per feature slot; ``moves``: scores of going from one language to the next."""

    languages: list[str]
    weights: np.ndarray
    moves: np.ndarray
    lexicon: np.ndarray


class Features(NamedTuple):
    """Slots of each word's own features, and of its trigrams from ``firsts`` on."""

    own: np.ndarray
    trigrams: np.ndarray
    firsts: np.ndarray


def _lower(texts: list[str | None]) -> Words:
    words = words_of([utf8(t) for t in texts])
    return words._replace(text=LOWER[words.text])


def _slot(value: np.ndarray, kind: int) -> np.ndarray:
    return ((np.atleast_1d(value) * _U(2 * kind + 1) + _U(kind)) * _U(0x9E3779B97F4A7C15)) >> _U(48)


def features(words: Words, hashes: np.ndarray, at: np.ndarray, lexicon: np.ndarray) -> Features:
    """Features of the words numbered ``at``."""
    starts, ends = words.starts[at], words.ends[at]
    size = ends - starts
    eight = np.ndarray((len(words.text) - 7,), "<u8", words.text, strides=(1,))
    low = np.array([(1 << 8 * k) - 1 for k in range(9)], np.uint64)
    head = eight[starts]
    own = [_slot(head & low[np.minimum(size, k)], k) for k in range(1, AFFIX + 1)]
    own += [_slot(eight[ends - np.minimum(size, k)] & low[np.minimum(size, k)], AFFIX + k) for k in range(1, AFFIX + 1)]
    known = hashes[at]
    if len(lexicon):
        listed = lexicon[np.minimum(np.searchsorted(lexicon, known), len(lexicon) - 1)] == known
        own.append(np.where(listed, _slot(known, 2 * AFFIX + 1), _slot(_U(0), 2 * AFFIX + 2)))
    firsts = np.cumsum(size) - size
    spot = np.arange(size.sum()) + np.repeat(starts - firsts, size)
    left = np.minimum(np.repeat(ends, size) - spot, 3)
    return Features(np.stack(own, axis=1), _slot(eight[spot] & low[left], 0), firsts)


def scores(found: Features, weights: np.ndarray) -> np.ndarray:
    """Score of each language for each word."""
    out = np.add.reduceat(weights[found.trigrams], found.firsts, axis=0)
    for column in found.own.T:
        out += weights[column]
    return out


def probabilities(scored: np.ndarray, begins: np.ndarray, moves: np.ndarray, block: int = 128) -> np.ndarray:
    """Forward-backward: probability of each language at each word of several texts end to end.

    ``begins`` marks first words, which do not depend on the word before. The words
    are cut into blocks that advance together: first the product of each block's
    steps, then the state at each block's edge, then every word from the edges.
    """
    n, k = scored.shape
    blocks = -(-n // block)
    fit = np.ones((blocks * block, k))
    fit[:n] = np.exp(scored - scored.max(axis=1, keepdims=True))
    fresh = np.ones(blocks * block, bool)
    fresh[:n] = begins
    fit = np.ascontiguousarray(fit.reshape(blocks, block, k).transpose(1, 0, 2))
    fresh = fresh.reshape(blocks, block).T
    step, even = np.exp(moves), np.ones((k, k))
    share = lambda x, axes: x / x.sum(axis=axes, keepdims=True)

    whole = np.broadcast_to(np.eye(k), (blocks, k, k))
    for t in range(block):
        moved = np.where(fresh[t][:, None, None], whole.sum(axis=2, keepdims=True), whole @ step)
        whole = share(moved * fit[t][:, None, :], (1, 2))
    into, out = np.ones((blocks, k)) / k, np.ones((blocks, k)) / k
    for b in range(1, blocks):
        into[b] = share(into[b - 1] @ whole[b - 1], 0)
        out[-1 - b] = share(whole[-b] @ out[-b], 0)
    ahead, state = np.empty_like(fit), into
    for t in range(block):
        state = share(np.where(fresh[t][:, None], 1.0, state @ step) * fit[t], 1)
        ahead[t] = state
    state = out
    for t in range(block - 1, -1, -1):
        ahead[t] *= state
        later = fit[t] * state
        state = share(np.where(fresh[t][:, None], later @ even, later @ step.T), 1)
    return share(ahead.transpose(1, 0, 2).reshape(-1, k)[:n], 1)


def word_languages(texts: list[str | None], model: Model) -> tuple[np.ndarray, np.ndarray]:
    """Probabilities of each language for every word of ``texts``, and where each text's words begin."""
    words = _lower(texts)
    if not len(words.starts):
        return np.zeros((0, len(model.languages))), words.firsts
    hashes = word_hashes(words)
    _, at, number = np.unique(hashes, return_index=True, return_inverse=True)
    scored = scores(features(words, hashes, at, model.lexicon), model.weights)[number]
    begins = np.zeros(len(hashes) + 1, bool)
    begins[words.firsts] = True
    return probabilities(scored, begins[:-1], model.moves), words.firsts


def fit(texts: list[str], labels: list[str], length: int = 64, rounds: int = 4, rate: float = 0.3, seed: int = 3,
        lexicon_words: int = 300, most_words: int = 400) -> Model:
    """Fit a model on texts and their languages.

    Each text gives ``most_words`` words at most, from a random place. Passages of
    8 to 64 words are shuffled and joined, then cut to sequences of ``length``, so
    neighbouring passages often differ in language. AdaGrad on the gradient of the
    sequences' likelihood.
    """
    chance, languages = np.random.default_rng(seed), sorted(set(labels))
    words = _lower(texts)
    hashes, counts = word_hashes(words), np.diff(words.firsts)
    label = np.repeat([languages.index(x) for x in labels], counts)
    frequent = [np.unique(hashes[label == i], return_counts=True) for i in range(len(languages))]
    lexicon = np.unique(np.concatenate([v[np.argsort(-c, kind="stable")[:lexicon_words]] for v, c in frequent]))
    passages = []
    for first, count in zip(words.firsts.tolist(), counts.tolist()):
        at = first + int(chance.integers(0, max(1, count - most_words + 1)))
        end = min(at + most_words, first + count)
        while at < end:
            size = int(chance.integers(8, 65))
            passages.append(np.arange(at, min(at + size, end)))
            at += size
    order = np.concatenate([passages[i] for i in chance.permutation(len(passages))])
    order = order[:max(1, len(order) // length) * length]
    k = len(languages)
    model = Model(languages, np.zeros((SLOTS, k), np.float32), np.zeros((k, k)), lexicon)
    seen, seen_moves, batch = np.full((SLOTS, k), 1e-6, np.float32), np.full((k, k), 1e-6), 64 * length
    for i in list(range(0, len(order), batch)) * rounds:
        at = order[i:i + batch]
        found, truth = features(words, hashes, at, lexicon), np.eye(k)[label[at]]
        begins = np.arange(len(at)) % length == 0
        scored = scores(found, model.weights)
        likely = probabilities(scored, begins, model.moves, length)
        error = ((truth - likely) / len(at)).astype(np.float32)
        slope = np.zeros((SLOTS, k), np.float32)
        for column in found.own.T:
            np.add.at(slope, column, error)
        np.add.at(slope, found.trigrams, np.repeat(error, np.diff(np.append(found.firsts, len(found.trigrams))), axis=0))
        seen += slope * slope
        model.weights[...] += rate * slope / np.sqrt(seen)
        inner = np.flatnonzero(~begins)
        pair = likely[inner - 1][:, :, None] * np.exp(model.moves) * likely[inner][:, None, :]
        pair /= np.maximum(pair.sum(axis=(1, 2), keepdims=True), 1e-300)
        turn = (truth[inner - 1].T @ truth[inner] - pair.sum(axis=0)) / len(at)
        seen_moves += turn * turn
        model.moves[...] += rate * turn / np.sqrt(seen_moves)
    return model


def train(labelled: DataFrame, per_language: int = 300, most_chars: int = 20_000) -> Model | None:
    """Fit on up to ``per_language`` random documents of each language of ``labelled`` (doc_id, text, lang).

    A text longer than ``most_chars`` gives that much, from a random place, so the
    sample's size is bounded. Of rows with one doc_id, one is used. None if no
    document has a language and a word.
    """
    known = labelled.where(F.col("lang").isNotNull())
    by_chance = Window.partitionBy("lang").orderBy(F.xxhash64("doc_id"), "doc_id")
    chosen = known.select("doc_id", "lang").withColumn("n", F.row_number().over(by_chance)).where(
        F.col("n") <= per_language).select("doc_id")
    spare = F.greatest(F.length("text") - most_chars, F.lit(0))
    passage = F.substring("text", (F.pmod(F.xxhash64("doc_id"), spare + 1) + 1).cast("int"), F.lit(most_chars))
    rows = known.join(F.broadcast(chosen), "doc_id", "left_semi").groupBy("doc_id").agg(
        F.min(F.struct(passage.alias("text"), "lang")).alias("one")).select("doc_id", "one.*").collect()
    rows = sorted((r.lang, r.doc_id, r.text) for r in rows if r.text and not r.text.isspace())
    return fit([r[2] for r in rows], [r[0] for r in rows]) if rows else None


def predict(docs: DataFrame, model: Model | None) -> DataFrame:
    """``docs`` with ``lang_pred`` and ``score``, the mean probability of that language over the words.

    A null text, or one without a letter, is ``und`` with score 0, as is every text
    without a model. Only ``text`` is looked at.
    """
    schema = docs.drop("lang_pred", "score").schema.add("lang_pred", "string").add("score", "double")

    def of(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for a, b in runs(pc.fill_null(pc.binary_length(batch.column("text")), 0).to_pylist()):
                part = batch.slice(a, b - a)
                texts = part.column("text").to_pylist()
                names, marks = [UNKNOWN] * len(texts), np.zeros(len(texts))
                lettered = [i for i, t in enumerate(texts) if model and t and any(map(str.isalpha, t))]
                if lettered:
                    likely, firsts = word_languages([texts[i] for i in lettered], model)
                    means = np.add.reduceat(likely, firsts[:-1], axis=0) / np.diff(firsts)[:, None]
                    for i, row in zip(lettered, means):
                        names[i], marks[i] = model.languages[int(row.argmax())], min(1.0, row.max())
                yield pa.RecordBatch.from_arrays([*part.columns, pa.array(names), pa.array(marks)], schema.names)

    return docs.drop("lang_pred", "score").mapInArrow(of, schema)


def held_out() -> Column:
    """A quarter of the documents, by id, that no model is fitted on."""
    return F.crc32(F.col("doc_id").cast("string")) % 4 == 2


def language_report(docs: DataFrame) -> DataFrame:
    """One row per document: predicted language, fitted on the documents that are not held out."""
    model = train(docs.where(~held_out()))
    return predict(docs.select("doc_id", held_out().alias("held_out"), "text"), model).drop("text")


def in_known_language(docs: DataFrame, least_score: float = 0.45) -> DataFrame:
    """``docs`` without texts in no language: no letter, or no language with a mean probability of ``least_score``.

    A text half in one learned language and half in another scores 0.5, and stays.
    Texts in no learned language often score less, but some pass for one. Where no
    document tells its language, each text with a letter is kept.
    """
    model = train(docs)
    if model is None:
        return docs.where(F.col("text").rlike(r"\p{L}"))
    # The other columns travel as one, so that none is taken for a prediction.
    others = F.struct(*(F.col(f"`{c}`") for c in docs.columns if c != "text"))
    judged = predict(docs.select("text", others.alias("row")), model)
    return judged.where((F.col("lang_pred") != UNKNOWN) & (F.col("score") >= least_score)).select(
        *(F.col(c if c == "text" else f"row.`{c}`") for c in docs.columns))
