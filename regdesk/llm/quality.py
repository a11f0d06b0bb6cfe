"""Quality rules: a table of thresholds compiled into one projection.

Every measure is a built-in column expression over one document's text, so a
document is judged where it is read: no shuffle, no Python. Words are runs of
characters other than the ASCII white space characters.
"""

from __future__ import annotations

from functools import reduce
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SPACE_RUN = r"[\x20\x09-\x0D]+"
SPACES = " \t\n\x0b\x0c\r"
SYMBOLS = r"[#*$%&|<>]"
WINDOW = 5

# Frequent function words of English, French, German and Spanish.
STOP_WORDS = (
    "the of and to in is that for it as with was on be by this are from at or an a not have "
    "la le les des du et en un une est que qui dans pour pas sur au avec il elle "
    "der die das und ist von den mit zu dem des ein eine für auf nicht im sich als auch "
    "el los las de y del se por con para es lo como más su al"
).split()


class Rule(NamedTuple):
    """``measure`` must lie in ``[least, most]`` in documents of ``from_words`` words or more."""

    name: str
    measure: str
    least: float | None
    most: float | None
    from_words: int = 0


RULES = (
    Rule("length", "n_words", 10, None),
    Rule("word_length", "mean_word_chars", 2, 20, 10),
    Rule("symbols", "symbols_per_word", None, 0.1, 10),
    Rule("stop_words", "stop_word_share", 0.02, None, 60),
    Rule("repeated_lines", "dup_line_share", None, 0.5, 10),
)


def _let(value: Column, body) -> Column:
    """``body(value)`` with ``value`` computed once."""
    return F.get(F.transform(F.array(value), body), F.lit(0))


def _repeated_words(w: Column) -> Column:
    """Words covered by a window of ``WINDOW`` words that occurs twice or more.

    Windows are compared by 64-bit hash. A text without a repeat ends at the
    distinct count; otherwise sorting (hash, position) puts equal windows side
    by side, and each repeated window adds the words up to the next one.
    """
    def covered(at: Column) -> Column:
        """``at``: the sorted starts of repeated windows."""
        steps = F.transform(at, lambda p, i: F.least(
            F.lit(WINDOW), F.coalesce(F.get(at, i + 1) - p, F.lit(WINDOW))))
        return F.aggregate(steps, F.lit(0), lambda total, step: total + step)

    def starts(ranked: Column) -> Column:
        same = lambda a, j: F.coalesce(F.get(ranked, j)["h"] == a["h"], F.lit(False))
        marked = F.transform(ranked, lambda a, i: F.when(same(a, i - 1) | same(a, i + 1), a["i"]))
        return F.sort_array(F.filter(marked, lambda p: p.isNotNull()))

    def of(grams: Column) -> Column:
        ranked = F.sort_array(F.transform(grams, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))
        return F.when(F.size(F.array_distinct(grams)) == F.size(grams), F.lit(0)).otherwise(
            _let(ranked, lambda r: _let(starts(r), covered)))

    grams = F.transform(F.slice(w, 1, F.greatest(F.size(w) - (WINDOW - 1), F.lit(0))),
                        lambda first, i: F.xxhash64(first, *(F.get(w, i + k) for k in range(1, WINDOW))))
    return _let(grams, of).cast("long")


def _measures(text: str) -> Column:
    """Struct of everything that the rules may name, but for the shares."""
    body = F.coalesce(F.col(text), F.lit(""))
    lines = F.filter(F.split(body, "\n", -1), lambda line: F.length(F.btrim(line, F.lit(SPACES))) > 0)
    words = F.when(F.length(F.btrim(body, F.lit(SPACES))) > 0,
                   F.split(F.btrim(body, F.lit(SPACES)), SPACE_RUN, -1)).otherwise(F.array().cast("array<string>"))
    found = lambda w, l: F.struct(
        F.size(w).cast("long").alias("n_words"),
        F.length(F.array_join(w, "")).cast("long").alias("word_chars"),
        F.size(F.regexp_extract_all(body, F.lit(SYMBOLS), F.lit(0))).cast("long").alias("n_symbols"),
        (F.size(l) - F.size(F.array_distinct(l))).cast("long").alias("n_dup_lines"),
        _repeated_words(w).alias("n_repeat_words"),
        F.size(F.filter(w, lambda word: word.isin(STOP_WORDS))).cast("long").alias("n_stop_words"),
        F.size(l).cast("long").alias("n_lines"),
    )
    return _let(words, lambda w: _let(lines, lambda l: found(w, l)))


def failed_rules(m: Column, rules: tuple[Rule, ...] = RULES) -> Column:
    """Names of the rules that the measures ``m`` break, in table order."""
    share = lambda part, whole: F.when(m[whole] > 0, m[part] / m[whole]).otherwise(0.0)
    value = {
        "mean_word_chars": share("word_chars", "n_words"),
        "symbols_per_word": share("n_symbols", "n_words"),
        "stop_word_share": share("n_stop_words", "n_words"),
        "dup_line_share": share("n_dup_lines", "n_lines"),
    }

    def broken(rule: Rule) -> Column:
        measure = value[rule.measure] if rule.measure in value else m[rule.measure]
        tests = [measure < rule.least] * (rule.least is not None) + [measure > rule.most] * (rule.most is not None)
        return (m["n_words"] >= rule.from_words) & reduce(lambda a, b: a | b, tests)

    return F.array_compact(F.array(*(F.when(broken(r), F.lit(r.name)) for r in rules)))


def verdict(text: str = "text", rules: tuple[Rule, ...] = RULES) -> Column:
    """Struct of a text's ``measures``, ``base_failed`` (under 10 words, or over a
    fifth of them in repeated windows), ``failed`` (names of broken rules) and ``kept``.

    One expression that computes each part once, so it can also stand in a filter.
    A null or empty text has no words: every measure is 0 and it is not kept.
    """
    def judged(m: Column) -> Column:
        base = (m["n_words"] < 10) | (100 * m["n_repeat_words"] > 20 * m["n_words"])
        return _let(F.struct(base.alias("base"), failed_rules(m, rules).alias("failed")), lambda v: F.struct(
            m.alias("measures"), v["base"].alias("base_failed"), v["failed"].alias("failed"),
            (~v["base"] & (F.size(v["failed"]) == 0)).alias("kept")))

    return _let(_measures(text), judged)


def quality_report(docs: DataFrame) -> DataFrame:
    """One row per document: its measures and the verdict."""
    m = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
    return docs.select("doc_id", verdict().alias("v")).select(
        "doc_id", *(F.col(f"v.measures.{c}") for c in m), "v.base_failed", "v.kept", "v.failed")


def of_good_quality(docs: DataFrame) -> DataFrame:
    """``docs`` without the documents that the rules reject."""
    return docs.where(verdict()["kept"])
