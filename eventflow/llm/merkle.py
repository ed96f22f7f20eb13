"""A Merkle manifest of a dataset: one root hash, and a proof for each row.

Every document is a leaf. The leaves of a source, by doc_id, form a tree in
which 16 neighbours share a parent; the sources' roots, by name, form the
tree above. A leaf and its siblings on the way up give the root again, so one
changed document shows without reading the others.

Leaves are handled in superblocks of 256 neighbours, so a source of any size
is spread over tasks. Hashes above the superblocks are worked out first. Then
each superblock's leaves meet the hashes on its way to the root, and one task
finishes its lower levels, joins the proofs and folds them.
"""

from __future__ import annotations

from hashlib import sha256

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from eventflow.llm.staging import written
from eventflow.operators.sizing import broadcast_if_small

FAN = 16
SUPERBLOCK = FAN * FAN
#: Levels of a tree that lie inside a superblock.
INNER = 2

AUDIT = "doc_id string, leaf string, subroot string, root string, proof array<string>, folded_root string, verified boolean"


def leaf_hash(text: Column) -> Column:
    """Hash of a document with this text. Each field is written with its
    length, so that no two different rows read alike; null is a dash."""
    fields = [c.cast("string") for c in (F.col("doc_id"), F.col("source"), F.col("lang"), F.col("n_chars"), text)]
    return F.sha2(F.concat(*(F.coalesce(F.concat(F.octet_length(f), F.lit(":"), f), F.lit("-")) for f in fields)), 256)


def audited(docs: DataFrame, received: Column | None = None) -> DataFrame:
    """Check a copy of documents against the manifest of the originals.

    received: text of a document in the copy, over the columns of docs; left
    out, the originals are checked against themselves.

    One row per document: doc_id, its leaf hash, the subroot of its source and
    the root, all of the originals; proof, which holds for each level the
    hashes before and after its own; folded_root, worked out from the received
    document and the proof; and verified, whether that is the root.

    Rows with equal or no doc_id are ordered by their hashes, those without
    one first. Repeated rows are leaves of their own. Nulls in any column, and
    a null source, are values like others. An empty table has no rows and no
    root. Other columns are ignored.
    """
    hashes = docs.select(
        F.struct("source").alias("tree"),
        "doc_id",
        leaf_hash(F.col("text")).alias("leaf"),
        leaf_hash(F.col("text") if received is None else received).alias("received"),
    )
    leaves = numbered(written(hashes, "leaves"), "doc_id", "leaf").withColumn("block", F.expr(f"place div {SUPERBLOCK}"))
    blocks = leaves.groupBy("tree", F.col("block").alias("place")).agg(
        F.any_value("height").alias("height"), in_order("leaf").alias("nodes")
    )
    nodes = F.col("nodes")
    for level in range(INNER):
        nodes = F.when(F.col("height") > level, parents(nodes)).otherwise(nodes)
    inside = climbed(written(blocks.select("tree", "place", "height", nodes[0].alias("node")), "superblocks"), INNER)
    tops = inside.select(F.lit(0).alias("tree"), F.col("tree").alias("source"), F.col("top").alias("node")).distinct()
    sources = numbered(written(tops, "sources"), "source")
    above = sources.join(climbed(sources, 0), ["tree", "place"])
    above = above.select(F.col("source").alias("tree"), F.col("path").alias("over"), F.col("top").alias("root"))
    outer = inside.join(broadcast_if_small(above), "tree").select(
        "tree", F.col("place").alias("block"), F.concat("path", "over").alias("path"), F.col("top").alias("subroot"), "root"
    )
    leaves = leaves.select("tree", "block", "place", "height", F.col("doc_id").cast("string"), "leaf", "received")
    checked = leaves.groupBy("tree", "block").cogroup(outer.groupBy("tree", "block")).applyInPandas(finished, AUDIT)
    return checked.withColumn("doc_id", F.col("doc_id").cast(docs.schema["doc_id"].dataType))


def numbered(rows: DataFrame, *order: str) -> DataFrame:
    """rows with their place in their tree, from 0, and the tree's height.

    Each partition of a global sort numbers its rows; what earlier ones hold
    of a tree is added from a table of partitions. No tree meets in one task.
    """
    placed = rows.repartitionByRange("tree", *order).sortWithinPartitions("tree", *order)
    placed = written(placed.withColumn("place", F.monotonically_increasing_id()), "places")
    part = F.shiftright("place", 33).alias("part")
    parts = placed.groupBy("tree", part).agg(F.min("place").alias("first"), F.count("*").alias("n"))
    tree = Window.partitionBy("tree")
    before = F.coalesce(F.sum("n").over(tree.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    size = F.sum("n").over(tree)
    height = F.when(size == 1, 0).otherwise(F.length(F.hex(size - 1)))  # hexadecimal digits: one for each level
    starts = parts.select("tree", "part", (before - F.col("first")).alias("shift"), height.alias("height"))
    found = placed.select("*", part).join(broadcast_if_small(starts), ["tree", "part"])
    return found.withColumn("place", F.col("place") + F.col("shift")).drop("part", "shift")


def in_order(node: str) -> Column:
    """Aggregate: the nodes by place."""
    return F.transform(F.sort_array(F.collect_list(F.struct("place", node))), lambda x: x[node])


def parents(nodes: Column) -> Column:
    """Hashes of each 16 consecutive nodes."""
    runs = F.sequence(F.lit(0), ((F.size(nodes) - 1) / FAN).cast("int"))
    return F.transform(runs, lambda i: F.sha2(F.array_join(F.slice(nodes, i * FAN + 1, F.lit(FAN)), ""), 256))


def climbed(nodes: DataFrame, level: int) -> DataFrame:
    """For every node of this level: the top of its tree, and its path there,
    which holds for each level the node's place among its run's members."""
    higher = nodes.where(F.col("height") > level)
    if higher.isEmpty():
        return arrived(nodes)
    runs = higher.groupBy("tree", F.expr(f"place div {FAN}").alias("place")).agg(F.any_value("height").alias("height"), in_order("node").alias("members"))
    runs = written(runs.withColumn("node", F.sha2(F.array_join("members", ""), 256)), "runs")
    over = runs.select("tree", "place", "members").join(climbed(runs, level + 1), ["tree", "place"])
    each = over.select("*", F.posexplode("members").alias("at", "node"))
    path = F.concat(F.array(F.struct("at", "members")), "path").alias("path")
    found = each.select("tree", (F.col("place") * FAN + F.col("at")).alias("place"), path, "top")
    return found.union(arrived(nodes.where(F.col("height") <= level)))


def arrived(nodes: DataFrame) -> DataFrame:
    """Nodes that are the top of their tree, with an empty path."""
    path = F.expr("cast(array() as array<struct<at:int,members:array<string>>>)")
    return nodes.select("tree", "place", path.alias("path"), F.col("node").alias("top"))


def digest(*nodes: str) -> str:
    return sha256("".join(nodes).encode()).hexdigest()


def finished(leaves: pd.DataFrame, outer: pd.DataFrame) -> pd.DataFrame:
    """The audit of one superblock: its leaves, and the one row of hashes on
    its way to the root."""
    leaves = leaves.sort_values("place")
    above = outer.iloc[0]
    levels = [leaves["leaf"].tolist()]
    for _ in range(min(INNER, leaves["height"].iloc[0])):
        levels.append([digest(*levels[-1][i : i + FAN]) for i in range(0, len(levels[-1]), FAN)])
    outside = [side for step in above["path"] for side in sides(step["members"], step["at"])]
    rows = []
    for i, (doc_id, leaf, node) in enumerate(zip(leaves["doc_id"], leaves["leaf"], leaves["received"])):
        proof = []
        for nodes in levels[:-1]:
            start = i // FAN * FAN
            proof += sides(nodes[start : start + FAN], i - start)
            i //= FAN
        proof += outside
        for before, after in zip(proof[::2], proof[1::2]):
            node = digest(before, node, after)
        rows.append((doc_id, leaf, above["subroot"], above["root"], proof, node, node == above["root"]))
    return pd.DataFrame(rows, columns=[c.split()[0] for c in AUDIT.split(", ")])


def sides(members: list[str], at: int) -> tuple[str, str]:
    """The members before and after one of them."""
    return "".join(members[:at]), "".join(members[at + 1 :])
