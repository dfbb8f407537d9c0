"""A tamper-evident manifest of a dataset: one digest for all documents, and a proof for each.

The documents of a source form a tree in order of ``doc_id``, and the trees of
all sources are the leaves of one more tree.  Every node is the digest of up to
``FAN_OUT`` nodes below it.  A proof of a document consists of the siblings on
its way to the root, with which anybody can recompute the root from the document.

Trees are cut into superblocks of neighbouring leaves, one task's work at a
time.  Each superblock is first reduced to its top node; these few outer nodes
go through the same steps until they fit into one superblock.  Then every
superblock meets the outer nodes on its way to the root, and one pass over it
finishes its own nodes, joins the proofs and recomputes the roots.
"""

from __future__ import annotations

from hashlib import sha256

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from txnrisk.operators.positions import with_position
from txnrisk.session import materialize

FAN_OUT = 3
SUPERBLOCK = FAN_OUT ** 7
FIELDS = ("doc_id", "source", "lang", "n_chars", "text")
# The siblings on a level of a way to the root: those before and those after the node, joined.
_STEPS = "array<struct<before:string,after:string>>"


def digest(*values: Column) -> Column:
    """SHA-256 of values with their length in bytes, so that no two rows look alike; a null is a single dash."""
    parts = [F.coalesce(F.concat(F.octet_length(v.cast("string")).cast("string"), F.lit(":"), v.cast("string")), F.lit("-"))
             for v in values]
    return F.sha2(F.concat(*parts), 256)


def _hash(text: str) -> str:
    return sha256(text.encode()).hexdigest()


def _climb(nodes: list[str], levels: int) -> tuple[list[list[str]], str]:
    """All levels of a superblock below its top, and the top."""
    below = []
    for _ in range(levels):
        below.append(nodes)
        nodes = [_hash("".join(nodes[at:at + FAN_OUT])) for at in range(0, len(nodes), FAN_OUT)]
    return below, nodes[0]


def _steps(below: list[list[str]], at: int) -> list[tuple[str, str]]:
    """The siblings of a node on each level up to the top of its superblock."""
    steps = []
    for nodes in below:
        first = at - at % FAN_OUT
        steps.append(("".join(nodes[first:at]), "".join(nodes[at + 1:first + FAN_OUT])))
        at //= FAN_OUT
    return steps


def _levels(size: int, superblock: int) -> int:
    """Levels from the leaves of a superblock to its top, in a tree of ``size`` leaves."""
    levels, width = 0, 1
    while width < min(size, superblock):
        levels, width = levels + 1, width * FAN_OUT
    return levels


def _tops(nodes: DataFrame, superblock: int) -> DataFrame:
    """The top of each superblock as a node of the tree above."""

    def reduced(block: pd.DataFrame) -> pd.DataFrame:
        block = block.sort_values("position")
        _, top = _climb(block["node"].tolist(), _levels(block["size"].iloc[0], superblock))
        return pd.DataFrame({"tree": block["tree"].iloc[:1], "position": block["block"].iloc[:1],
                             "size": -(-block["size"].iloc[:1] // superblock), "node": [top]})

    return nodes.groupBy("tree", "block").applyInPandas(reduced, "tree long, position long, size long, node string")


def _with_block(nodes: DataFrame, superblock: int) -> DataFrame:
    return nodes.withColumn("block", F.expr(f"position div {superblock}"))


def _ways(nodes: DataFrame, longest: int, superblock: int) -> DataFrame:
    """``tree``, ``position``, ``steps`` to the top of the tree, and that ``top``, for each node.

    ``nodes`` has ``tree``, ``position``, ``size`` (nodes in the tree) and
    ``node``; no tree has more than ``longest`` nodes.
    """
    nodes = _with_block(nodes, superblock)
    if longest > superblock:
        outer = _ways(materialize(_tops(nodes, superblock)), -(-longest // superblock), superblock)
    else:
        outer = nodes.select("tree", F.lit(0).cast("long").alias("position"), F.lit("").alias("top"),
                             F.array().cast(_STEPS).alias("steps")).distinct()

    def joined(block: pd.DataFrame, outer: pd.DataFrame) -> pd.DataFrame:
        block = block.sort_values("position")
        below, top = _climb(block["node"].tolist(), _levels(block["size"].iloc[0], superblock))
        rest = [(step["before"], step["after"]) for step in outer["steps"].iloc[0]]
        return pd.DataFrame({"tree": block["tree"], "position": block["position"], "top": outer["top"].iloc[0] or top,
                             "steps": [_steps(below, at) + rest for at in range(len(block))]})

    return nodes.groupBy("tree", "block").cogroup(
        outer.withColumnRenamed("position", "block").groupBy("tree", "block")).applyInPandas(
        joined, f"tree long, position long, top string, steps {_STEPS}")


def manifest(docs: DataFrame, received: str = "text", superblock: int = SUPERBLOCK) -> DataFrame:
    """Digests, proof and check of each document.

    ``leaf`` is the digest of the document's fields, ``subroot`` that of all
    documents of its source, ``root`` that of all sources; ``proof_sha256`` is the digest
    of its proof.  ``folded_root`` follows from the proof and the document with
    the text in the column ``received``, and ``verified`` tells whether it is the root.

    Nulls, empty and very long texts have digests of their own.  Documents
    without a source form a tree; those without a ``doc_id`` come first in
    theirs.  Rows with the same ``doc_id`` stand in order of their digest, and
    equal rows are a leaf each.  Other columns are ignored.  ``superblock``, a
    power of ``FAN_OUT``, changes the size of the work of a task, but no result.
    """
    # ids pass through pandas as text, since it turns integers with nulls into floating point
    received = F.col(received)
    fields = [F.col(name) for name in FIELDS]
    leaves = docs.select(F.col("source"), F.col("doc_id"), digest(*fields).alias("node"),
                         F.when(~received.eqNullSafe(F.col("text")), digest(*fields[:-1], received)).alias("changed"))
    leaves = with_position(leaves, ["source", "doc_id", "node"], "at").drop("n")
    sources = leaves.groupBy("source").agg(F.min("at").alias("first"), F.count(F.lit(1)).alias("size"))
    sources = materialize(with_position(sources, ["source"], "tree"))
    longest, n_sources = sources.agg(F.max("size"), F.max("n")).first()
    if not longest:
        longest = n_sources = 0
    placed = sources.select(F.col("source").alias("of"), "first", "size", "tree")
    nodes = _with_block(leaves.join(placed, F.col("source").eqNullSafe(F.col("of"))).select(
        "tree", (F.col("at") - F.col("first")).alias("position"), "size", "node", "changed",
        F.col("doc_id").cast("string").alias("doc_id")), superblock)
    tops = materialize(_tops(nodes.drop("changed", "doc_id"), superblock))
    tops = materialize(_ways(tops, -(-longest // superblock), superblock))
    subroots = tops.where("position = 0").select(
        F.lit(0).cast("long").alias("tree"), F.col("tree").alias("position"), F.lit(n_sources).cast("long").alias("size"),
        F.col("top").alias("node"))
    to_root = _ways(subroots, n_sources, superblock).select(F.col("position").alias("tree"), F.col("top").alias("root"),
                                                F.col("steps").alias("last_steps"))
    outer = tops.join(to_root, "tree").select("tree", F.col("position").alias("block"), F.col("top").alias("subroot"), "root",
                                              F.concat("steps", "last_steps").alias("steps"))

    def proven(block: pd.DataFrame, outer: pd.DataFrame) -> pd.DataFrame:
        block = block.sort_values("position")
        below, _ = _climb(block["node"].tolist(), _levels(block["size"].iloc[0], superblock))
        subroot, root = outer["subroot"].iloc[0], outer["root"].iloc[0]
        rest = [(step["before"], step["after"]) for step in outer["steps"].iloc[0]]
        proofs, folded = [], []
        for at, (leaf, changed) in enumerate(zip(block["node"], block["changed"])):
            steps = _steps(below, at) + rest
            proofs.append(_hash("".join([before + after for before, after in steps])))
            node = changed or leaf
            for before, after in steps:
                node = _hash(before + node + after)
            folded.append(node)
        return pd.DataFrame({"doc_id": block["doc_id"], "leaf": block["node"], "subroot": subroot, "root": root,
                             "proof_sha256": proofs, "folded_root": folded})

    proofs = nodes.groupBy("tree", "block").cogroup(outer.groupBy("tree", "block")).applyInPandas(
        proven, "doc_id string, leaf string, subroot string, root string, proof_sha256 string, folded_root string")
    return proofs.withColumn("doc_id", F.col("doc_id").cast(docs.schema["doc_id"].dataType)).withColumn(
        "verified", F.col("folded_root") == F.col("root"))
