"""Names that differ in a few characters.

Two names at distance ``most`` or less: when one is cut into ``most + 1`` pieces, at
least one piece has no change in it and stands in the other name, moved by ``most``
places at most. So a plain join on (length, piece number, piece) finds every such pair,
and only those pairs are compared.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def _pieces(name: Column, length: Column, piece: Column, count: int, shift: Column) -> Column:
    """The text where ``piece`` of a name of ``length`` would lie in ``name``, moved by ``shift``; NULL outside it."""
    start = F.floor(length * piece / count) + shift
    size = F.floor(length * (piece + 1) / count) + shift - start
    inside = (start >= 0) & (start + size <= F.length(name))
    return F.when(inside, F.struct(length.alias("length"), piece.alias("piece"), F.substr(
        name, (start + 1).cast("int"), size.cast("int")).alias("text")))


def _range(low: int, high: int) -> Column:
    return F.array(*(F.lit(n) for n in range(low, high + 1)))


def close_names(wanted: DataFrame, known: DataFrame, by: str, most: int = 2) -> DataFrame:
    """(``by``, name, known_name, distance) for each pair of names at distance ``most`` or less.

    ``wanted`` and ``known`` hold distinct (``by``, name); only names of one value of
    ``by`` are compared. The distance counts characters inserted, deleted or replaced.
    """
    name, count = F.col("name"), most + 1
    stored = known.select(by, F.col("name").alias("known_name"), F.explode(F.transform(
        _range(0, most), lambda i: _pieces(name, F.length(name), i, count, F.lit(0)))).alias("key"))
    asked = F.flatten(F.transform(_range(-most, most), lambda more: F.flatten(F.transform(
        _range(0, most), lambda i: F.transform(
            _range(-most, most), lambda shift: _pieces(name, F.length(name) + more, i, count, shift))))))
    probes = wanted.select(by, "name", F.explode(F.array_distinct(F.array_compact(asked))).alias("key"))
    distance = F.levenshtein("name", "known_name", most)
    return (probes.join(stored, [by, "key"]).select(by, "name", "known_name", distance.alias("distance"))
            .where("distance >= 0").distinct())
