"""Near-duplicate vectors by lattice hashing.

Each table turns a unit vector by random projections into two points of eight
dimensions and rounds both to the E8 lattice; vectors in one cell are candidates.
A vector also looks into the neighbouring cells closest to it, since a close pair
may lie on either side of a border. The cosine of every candidate pair decides.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations, product

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from regdesk.llm.components import components
from regdesk.llm.hashing import join_hashes
from regdesk.session import work_folder

TABLES, POINTS, NEIGHBOURS = 16, 2, 2
# Projections of a unit vector vary by 1 whatever its length; this is the size of a lattice step's inverse.
SCALE = 0.7
CELLS = "id long, t int, cell long, own boolean"


def roots() -> np.ndarray:
    """The 240 shortest vectors of E8: two coordinates of 1 or -1, or all of a half with an even number of minuses."""
    whole = np.zeros((112, 8))
    for row, ((i, j), (a, b)) in zip(whole, product(combinations(range(8), 2), product((1, -1), repeat=2))):
        row[i], row[j] = a, b
    halves = np.array([s for s in product((0.5, -0.5), repeat=8) if sum(x < 0 for x in s) % 2 == 0])
    return np.concatenate([whole, halves])


def _even(x: np.ndarray) -> np.ndarray:
    """Nearest whole numbers with an even sum."""
    near = np.rint(x)
    rest = x - near
    odd = np.flatnonzero(near.sum(axis=1) % 2)
    worst = np.abs(rest[odd]).argmax(axis=1)
    near[odd, worst] += np.where(rest[odd, worst] < 0, -1, 1)
    return near


def nearest_point(x: np.ndarray) -> np.ndarray:
    """Nearest E8 lattice point of each row of eight numbers."""
    a, b = _even(x), _even(x - 0.5) + 0.5
    return np.where((((x - a) ** 2).sum(axis=1) <= ((x - b) ** 2).sum(axis=1))[:, None], a, b)


def _key(points: np.ndarray) -> np.ndarray:
    return np.ascontiguousarray((2 * points).astype(np.int8)).view("<u8")[:, 0]


def cells(unit: np.ndarray, table: int) -> np.ndarray:
    """Cells of unit vectors in a table: the own one first, then those next to it."""
    chance = np.random.default_rng([table, unit.shape[1]])
    project = chance.normal(size=(unit.shape[1], 8 * POINTS)) * SCALE
    shifted = unit @ project + chance.uniform(0, 2, 8 * POINTS)
    own, near, steps = [], [], roots()
    for p in range(POINTS):
        x = shifted[:, 8 * p:8 * p + 8]
        point = nearest_point(x)
        best = np.argpartition(-((x - point) @ steps.T), NEIGHBOURS, axis=1)[:, :NEIGHBOURS]
        own.append(_key(point))
        near.append([_key(point + steps[best[:, i]]) for i in range(NEIGHBOURS)])
    out = [join_hashes(own[0], own[1])]
    out += [join_hashes(a, own[1]) for a in near[0]] + [join_hashes(own[0], b) for b in near[1]]
    out += [join_hashes(a, b) for a in near[0] for b in near[1]]
    return np.stack(out, axis=1).view(np.int64)


def _of_length(column: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """(row numbers, vectors) of a list column for each length of vector."""
    sizes = np.diff(column.offsets.to_numpy())
    flat, starts = column.values.to_numpy(zero_copy_only=False), column.offsets.to_numpy()[:-1]
    for size in np.unique(sizes):
        rows = np.flatnonzero(sizes == size)
        yield rows, flat[starts[rows][:, None] + np.arange(size)].astype(np.float64)


def _unit(x: np.ndarray) -> np.ndarray:
    x = x / np.abs(x).max(axis=1, keepdims=True)
    return x / np.sqrt((x * x).sum(axis=1, keepdims=True))


def _into_cells(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        ids = batch.column("id").to_numpy()
        for rows, vectors in _of_length(batch.column("embedding")):
            for table in range(TABLES):
                found = cells(_unit(vectors), table)
                n, k = found.shape
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.repeat(ids[rows], k)), pa.array(np.full(n * k, table, np.int32)),
                     pa.array(found.ravel()), pa.array(np.tile(np.arange(k) == 0, n))], ["id", "t", "cell", "own"])


def near_vectors(vectors: DataFrame, least_cosine: float = 0.95) -> DataFrame:
    """(vec_id, n_links, component_id) for every row of ``vectors`` (vec_id, embedding).

    ``n_links`` counts the other rows whose cosine with this one is ``least_cosine``
    or more; ``component_id`` is the smallest vec_id reachable by such links. Equal
    vectors are compared once and counted as often as they occur. A vector that is
    null, empty or zero, or holds a null, NaN or infinity, links with nothing.
    Vectors of different lengths do not link.
    """
    spark, folder = vectors.sparkSession, work_folder(vectors.sparkSession, "vectors")
    rows = vectors.select(F.col("vec_id").cast("long"), F.col("embedding").cast("array<double>"))
    usable = F.expr("""coalesce(size(embedding) > 0 and exists(embedding, x -> x <> 0) and
        forall(embedding, x -> x is not null and not isnan(x) and abs(x) < double('infinity')), false)""")
    rows.where(usable).groupBy("embedding").agg(F.min("vec_id").alias("id"), F.count("*").alias("n")).write.parquet(
        f"{folder}/different")
    different = spark.read.schema("embedding array<double>, id long, n long").parquet(f"{folder}/different")
    placed = different.select("id", "embedding").mapInArrow(_into_cells, CELLS)
    own, looked = placed.where("own").alias("a"), placed.alias("b")
    met = own.join(looked, F.expr("a.t = b.t and a.cell = b.cell and a.id <> b.id")).select(
        F.least("a.id", "b.id").alias("x"), F.greatest("a.id", "b.id").alias("y")).distinct()
    side = lambda id_, name, n: different.select(
        F.col("id").alias(id_), F.col("embedding").alias(name), F.col("n").alias(n))

    def alike(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keep = np.zeros(batch.num_rows, bool)
            right = {len(v[0]): (r, v) for r, v in _of_length(batch.column("v"))} if batch.num_rows else {}
            for rows, left in _of_length(batch.column("u")) if batch.num_rows else ():
                others, vectors = right.get(left.shape[1], (rows[:0], left[:0]))
                both, i, j = np.intersect1d(rows, others, assume_unique=True, return_indices=True)
                keep[both] = (_unit(left[i]) * _unit(vectors[j])).sum(axis=1) >= least_cosine
            yield batch.select(["x", "y", "nx", "ny"]).filter(pa.array(keep))

    met.join(side("x", "u", "nx"), "x").join(side("y", "v", "ny"), "y").mapInArrow(
        alike, "x long, y long, nx long, ny long").write.parquet(f"{folder}/links")
    links = spark.read.schema("x long, y long, nx long, ny long").parquet(f"{folder}/links")
    counts = links.select(F.explode(F.expr("array(struct(x as id, ny as n), struct(y as id, nx as n))")).alias("l")).groupBy(
        "l.id").agg(F.sum("l.n").alias("others"))
    known = (different.join(counts, "id", "left")
             .join(components(links.select("x", "y")).withColumnRenamed("node", "id"), "id", "left")
             .select("embedding", (F.coalesce("others", F.lit(0)) + F.col("n") - 1).alias("n_links"),
                     F.coalesce("component", "id").alias("component_id")))
    return rows.join(known, "embedding", "left").select(
        "vec_id", F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"),
        F.coalesce("component_id", "vec_id").alias("component_id"))


def near_vector_report(vectors: DataFrame) -> DataFrame:
    """One row per vector: links, component, and whether it stands for its component."""
    return near_vectors(vectors.select("vec_id", "embedding")).withColumn("kept", F.expr("vec_id = component_id"))
