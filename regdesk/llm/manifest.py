"""Merkle manifest of a dataset: one digest for all rows, and a proof for each row.

Rows are leaves of one tree per group; the roots of the groups are the leaves of a
last tree. A node is the hash of up to ``FANOUT`` nodes below it, written one after
another in hexadecimal. Leaves are numbered and cut into aligned blocks, which build
their part of the tree alone. Above the blocks nothing is sent down again: in each
round, blocks that stand at the same place below sibling nodes swap those nodes, and
every one of them hashes the parent itself. After the last round each block knows the
root and every sibling on its way there.
"""

from __future__ import annotations

import hashlib

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StringType, StructField, StructType

from regdesk.session import work_folder

FANOUT = 2
# Levels of a tree that one block holds: 4,096 leaves.
LEVELS = 12
# Rounds planned at once, before their result is written.
ROUNDS = 8
PATH = ArrayType(StructType([StructField("left", StringType()), StructField("right", StringType())]))


def row_hash(*values: Column) -> Column:
    """SHA-256 of a row: each value as text after its length in bytes, or ``-`` for null."""
    def field(value: Column) -> Column:
        text = value.cast("string")
        return F.when(value.isNull(), "-").otherwise(F.concat(F.octet_length(text).cast("string"), F.lit(":"), text))

    return F.sha2(F.concat(*map(field, values)), 256)


def folded(leaf: Column, proof: Column) -> Column:
    """The root that ``leaf`` leads to along ``proof``."""
    return F.aggregate(proof, leaf, lambda node, step: F.sha2(F.concat(step["left"], node, step["right"]), 256))


def _numbered(rows: DataFrame, order: list[str], path: str) -> DataFrame:
    """``rows`` with ``at``, their place in their tree by ``order``, and ``leaves``, the tree's size.

    Rows are sorted across all tasks and written; a tree's rows in one task follow each
    other, so only one count per tree and task has to be summed.
    """
    lines = F.monotonically_increasing_id()
    keys = ["tree", *order, "line"]  # the line parts equal rows, however many there are
    (rows.withColumn("line", lines).repartitionByRange(*keys).sortWithinPartitions(*keys)
     .withColumns({"line": lines, "part": F.spark_partition_id()}).write.parquet(path))
    rows = rows.sparkSession.read.parquet(path)
    runs = rows.groupBy("tree", "part").agg(F.min("line").alias("first"), F.count("*").alias("here"))
    tree = Window.partitionBy("tree")
    before = F.coalesce(F.sum("here").over(tree.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    runs = runs.select("tree", "part", (before - F.col("first")).alias("shift"), F.sum("here").over(tree).alias("leaves"))
    return rows.join(runs, ["tree", "part"]).withColumn("at", F.col("line") + F.col("shift")).drop("line", "part", "shift")


def _levels(leaves: list[str], alone: bool, levels: int) -> list[list[str]]:
    """Nodes of a block from its leaves to its one top node, which a block that is a whole tree reaches early."""
    out = [leaves]
    while len(out[-1]) > 1 or not alone and len(out) <= levels:
        nodes = out[-1]
        out.append([hashlib.sha256("".join(nodes[i:i + FANOUT]).encode()).hexdigest() for i in range(0, len(nodes), FANOUT)])
    return out


def _steps(nodes: list[str], leaf: np.ndarray) -> list[np.ndarray]:
    """Siblings to the left and to the right of the node above each leaf."""
    runs = [(nodes[i:i + FANOUT], side) for i in range(0, len(nodes), FANOUT) for side in range(min(FANOUT, len(nodes) - i))]
    return [np.array(["".join(part) for part in parts], object)[leaf] for parts in (
        (run[:side] for run, side in runs), (run[side + 1:] for run, side in runs))]


def _tops(leaves: DataFrame, levels: int) -> DataFrame:
    """(tree, block, blocks, node): what each block adds up to."""
    def top(key: tuple, rows: pa.Table) -> pa.Table:
        rows = rows.sort_by("at")
        blocks = rows.column("blocks")[0].as_py()
        node = _levels(rows.column("leaf").to_pylist(), blocks == 1, levels)[-1][0]
        return pa.table({"tree": [key[0].as_py()], "block": [key[1].as_py()], "blocks": [blocks], "node": [node]})

    return leaves.select("tree", "block", "blocks", "at", "row.leaf").groupBy("tree", "block").applyInArrow(
        top, "tree string, block long, blocks long, node string")


def _proven(leaves: DataFrame, above: DataFrame, levels: int) -> DataFrame:
    """``leaves`` with ``subroot``, ``root`` and ``proof``, given those of their blocks."""
    def prove(key: tuple, rows: pa.Table, top: pa.Table) -> pa.Table:
        rows, top = rows.sort_by("at").combine_chunks(), top.to_pylist()[0]
        count, row = len(rows), rows.column("row").combine_chunks()
        nodes = _levels(row.field("leaf").to_pylist(), rows.column("blocks")[0].as_py() == 1, levels)[:-1]
        steps = [_steps(level, np.arange(count) // FANOUT**n) for n, level in enumerate(nodes)]
        steps += [[np.full(count, step[side], object) for side in ("left", "right")] for step in top["path"]]
        sides = [pa.array(np.array([s[i] for s in steps], object).T.ravel(), pa.string()) for i in (0, 1)]
        proof = pa.ListArray.from_arrays(pa.array(np.arange(count + 1, dtype=np.int32) * len(steps)),
                                         pa.StructArray.from_arrays(sides, ["left", "right"]))
        return pa.table({"row": row, "subroot": [top["subroot"]] * count, "root": [top["root"]] * count, "proof": proof})

    schema = StructType([leaves.schema["row"], *(StructField(c, StringType()) for c in ("subroot", "root"))]).add(
        "proof", PATH)
    return leaves.select("tree", "block", "blocks", "at", "row").groupBy("tree", "block").cogroup(
        above.groupBy("tree", "block")).applyInArrow(prove, schema)


def _swapped(nodes: DataFrame, width: int) -> DataFrame:
    """One round: ``nodes`` (tree, block, blocks, node, path), each now with its parent.

    Before it, ``width`` neighbouring blocks share a node. A tree's last node may stand
    over fewer; its blocks then answer for the missing ones too.
    """
    last = F.floor((F.col("blocks") - 1) / width)
    inside, here = F.col("block") % width, F.floor(F.col("block") / width)
    present = F.col("blocks") - last * width
    answers = F.when((here == last) & (last % FANOUT != 0) & (present < width), F.sequence(inside, F.lit(width - 1), present))
    sent = nodes.withColumn("inside", F.explode(F.coalesce(answers, F.array(inside)))).select(
        "tree", (F.floor(here / FANOUT) * width * FANOUT + F.col("inside")).alias("pair"), "blocks",
        F.struct((here % FANOUT).alias("side"), "node", "block",
                 F.when(F.col("inside") == inside, F.col("path")).alias("path")).alias("member"))
    met = sent.groupBy("tree", "blocks", "pair").agg(F.array_sort(F.collect_list("member")).alias("members"))
    met = met.withColumn("parent", F.sha2(F.array_join("members.node", ""), 256))
    own = met.select("tree", "blocks", "parent", "members", F.explode("members").alias("own")).where("own.path is not null")
    beside = lambda test: F.array_join(F.transform(F.filter("members", test), lambda m: m["node"]), "")
    step = F.struct(beside(lambda m: m["side"] < F.col("own.side")).alias("left"),
                    beside(lambda m: m["side"] > F.col("own.side")).alias("right"))
    done = F.col("blocks") <= width
    return own.select("tree", "own.block", "blocks", F.when(done, F.col("own.node")).otherwise(F.col("parent")).alias("node"),
                      F.when(done, F.col("own.path")).otherwise(F.concat("own.path", F.array(step))).alias("path"))


def _joined(nodes: DataFrame) -> DataFrame:
    """``nodes`` (tree, block, blocks, node), one per block: now each with its tree's root and the path there."""
    nodes = nodes.withColumn("path", F.array().cast(PATH))
    most, width, turn = nodes.agg(F.max("blocks")).first()[0] or 0, 1, 0
    while width < most:
        nodes, width, turn = _swapped(nodes, width), width * FANOUT, turn + 1
        if turn % ROUNDS == 0:
            nodes = nodes.checkpoint()
    return nodes


def proofs(rows: DataFrame, order: list[str], levels: int = LEVELS) -> DataFrame:
    """Every row of ``rows`` (group, leaf and any others) with ``subroot``, ``root`` and ``proof``.

    ``leaf`` is a row's hash in hexadecimal. Leaves of a group ascend by ``order``, then
    by hash; groups ascend by name, rows without one first. ``proof`` lists the siblings
    to the left and right on each level up to the root; see ``folded``. A group of one
    row is its own root, and a single group's root is the root of all. Equal rows are
    leaves of their own. No rows give no rows. A block holds ``levels`` levels of a tree.
    """
    spark, folder = rows.sparkSession, work_folder(rows.sparkSession, "manifest")
    held, size = [c for c in rows.columns if c != "group"], FANOUT**levels
    # Names keep their order behind a common first letter, and null has a name before all.
    tree = F.when(F.col("group").isNull(), "").otherwise(F.concat(F.lit("="), F.col("group").cast("string")))
    leaves = _numbered(rows.select(tree.alias("tree"), F.struct(*held).alias("row"), *(F.col(c).alias(f"key{i}") for i, c in
                       enumerate([*order, "leaf"]))), [f"key{i}" for i in range(len(order) + 1)], f"{folder}/leaves")
    leaves = leaves.withColumns({"block": F.floor(F.col("at") / size), "blocks": F.ceil(F.col("leaves") / size)})
    _joined(_tops(leaves, levels)).write.parquet(f"{folder}/subroots")
    tops = spark.read.parquet(f"{folder}/subroots")
    groups = _numbered(tops.where("block = 0").select(F.lit("").alias("tree"), F.col("tree").alias("name"), "node"),
                       ["name"], f"{folder}/groups")
    roots = _joined(groups.select("tree", F.col("at").alias("block"), F.col("leaves").alias("blocks"), "node"))
    roots = roots.join(groups.select(F.col("at").alias("block"), "name"), "block").select(
        F.col("name").alias("tree"), F.col("node").alias("root"), F.col("path").alias("last"))
    above = tops.join(roots, "tree").select("tree", "block", F.col("node").alias("subroot"), "root", F.concat("path", "last").alias("path"))
    return _proven(leaves, above, levels).select("row.*", "subroot", "root", "proof")


def tamper_report(docs: DataFrame, levels: int = LEVELS) -> DataFrame:
    """Manifest of ``docs`` by language, and a trial of it: in one document of seven, picked by the checksum of its
    doc_id, n_chars is raised by one. ``folded_root`` is what the row as then read leads to, ``verified`` whether that
    is the root. A missing n_chars stays missing, so such a document still holds."""
    fields = [F.col(c) for c in ("doc_id", "source", "lang", "n_chars", "text")]
    picked = F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 7 == 0, F.lit(False))
    altered = [F.col("n_chars") + 1 if i == 3 else c for i, c in enumerate(fields)]
    rows = docs.select("doc_id", F.col("lang").alias("group"), row_hash(*fields).alias("leaf"),
                       F.when(picked, row_hash(*altered)).alias("altered"))
    proven = proofs(rows, ["doc_id"], levels).withColumn("folded_root", folded(F.coalesce("altered", "leaf"), F.col("proof")))
    siblings = F.array_join(F.transform("proof", lambda s: F.concat(s["left"], s["right"])), "")
    return proven.select("doc_id", "leaf", "subroot", "root", F.sha2(siblings, 256).alias("proof_sha256"),
                         "folded_root", (F.col("folded_root") == F.col("root")).alias("verified"))
