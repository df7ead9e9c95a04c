"""A Merkle manifest: one digest that vouches for every row of a table, and each row's proof.

Rows are leaves, in the order of their ids.  Every two neighbours are hashed into their
parent, and a last one without a neighbour is hashed alone, until each group of rows has
one subroot; the subroots make the root the same way.  Whoever holds the root can check
a single row with the siblings on its way up, without the other rows.

Nodes lie in blocks of ``2**BITS`` neighbours, each a window of its own, so no task ever
holds a whole group.  Within a block the rows stay where they are: on each level the
first child stands for its parent, siblings are a fixed number of rows apart, and ``lag``
and ``lead`` fetch them.  The tops of the blocks are the rows of the next round.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from linkrank.workspace import Workspace

#: Levels that one round climbs.
BITS = 10


def leaf_digest(*columns: Column) -> Column:
    """SHA-256 of a row's fields, in hex: each is its length in UTF-8 bytes, ``:`` and its text, or ``-`` for null."""
    texts = [column.cast("string") for column in columns]
    fields = [F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts]
    return F.sha2(F.concat(*fields), 256)


def merkle_manifest(rows: DataFrame, work: Workspace, bits: int = BITS) -> DataFrame:
    """Prove that each row belongs to the table, and check the rows as they were presented.

    ``rows`` has ``id``, ``group`` (a string), ``leaf`` (the row's digest) and ``presented``
    (the digest of the row as someone else holds it; null if that is ``leaf``).  Returns
    ``id``, ``leaf``, ``subroot`` and ``root``; ``proof``, the siblings on the way from the
    leaf to the root, each behind ``<`` if it stands to the left, ``>`` to the right, and
    ``=`` where there is none; ``folded_root``, the root that ``presented`` leads to with
    them; and ``verified``, whether that is the root.

    Null ids come first, rows of one id by their digest; a null group is one of its own and
    comes before all others.  An empty table has no manifest, and gives no rows.
    """
    leaves = rows.select(
        F.coalesce(F.concat(F.lit("="), F.col("group")), F.lit("")).alias("group"),
        F.struct("id", "leaf", F.coalesce("presented", "leaf").alias("presented")).alias("own"),
        F.col("leaf").alias("node"),
    )
    leaves = work.parquet(leaves, "leaves")
    leaves = _numbered(leaves, ["own.id", "node"], work, "numbered")
    proved = _proofs(leaves, _largest(leaves), work, bits, "rows", lambda tops: _joined_groups(tops, work, bits))
    folded = F.aggregate(F.split("path", "(?=[<>=])"), F.col("own.presented"), _fold)
    return proved.select("own.id", "own.leaf", "top.subroot", "top.root", F.col("path").alias("proof"), folded.alias("folded_root")).withColumn(
        "verified", F.col("folded_root") == F.col("root")
    )


def siblings_digest(proof: Column) -> Column:
    """SHA-256 of a proof's siblings, laid end to end."""
    return F.sha2(F.translate(proof, "<>=", ""), 256)


def _fold(node: Column, step: Column) -> Column:
    """The parent of a node, given one step of a proof."""
    sibling = F.substring(step, 2, 64)
    pair = F.when(step.startswith("<"), F.concat(sibling, node)).otherwise(F.concat(node, sibling))
    return F.when(step == "", node).otherwise(F.sha2(pair, 256))


def _numbered(nodes: DataFrame, order: list[str], work: Workspace, name: str) -> DataFrame:
    """Add each node's place in its group, from 0, and the size of the group.

    The nodes are sorted across the cluster.  A group that spans partitions is counted
    from their sizes, one row for each partition and group.
    """
    row = F.monotonically_increasing_id()
    placed = work.parquet(nodes.repartitionByRange("group", *order).sortWithinPartitions("group", *order).withColumn("row", row), name)
    placed = placed.withColumn("part", F.shiftright("row", 33))
    runs = placed.groupBy("group", "part").agg(F.min("row").alias("first"), F.count(F.lit(1)).alias("size"))
    group = Window.partitionBy("group")
    runs = runs.select(
        "group", "part", (F.col("first") - F.sum("size").over(group.orderBy("part")) + F.col("size")).alias("zero"), F.sum("size").over(group).alias("n")
    )
    return placed.join(runs, ["group", "part"]).select(*nodes.columns, (F.col("row") - F.col("zero")).alias("pos"), "n")


def _largest(nodes: DataFrame) -> int:
    return nodes.agg(F.max("n")).first()[0] or 0


def _proofs(nodes: DataFrame, most: int, work: Workspace, bits: int, name: str, crown: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """``group``, ``pos``, ``own``, ``path`` to the top of everything, and ``top``, for each node.

    No group has more than ``most`` nodes.  ``crown`` gives the result for nodes that are
    alone in their group.
    """
    if most <= 1:
        return crown(nodes)
    bits = min(bits, (most - 1).bit_length())
    width = 1 << bits
    climbed = work.parquet(_climb(nodes, bits), name)
    tops = climbed.where(F.col("pos") % width == 0).select(
        "group", F.shiftright("pos", bits).alias("pos"), F.shiftright(F.col("n") + width - 1, bits).alias("n"), "node", F.lit(None).alias("own")
    )
    above = _proofs(tops, -(-most // width), work, bits, f"{name}-up", crown).select("group", F.col("pos").alias("block"), F.col("path").alias("higher"), "top")
    return _descend(climbed, bits).join(above, ["group", "block"]).select("group", "pos", "own", F.concat("path", "higher").alias("path"), "top")


def _near() -> Window:
    """The nodes of a block, in order; as ``block`` is a column, one shuffle serves all levels."""
    return Window.partitionBy("group", "block").orderBy("pos")


def _level(k: int) -> tuple[int, Column, Column]:
    """How far apart siblings are on level ``k``, which rows stand for a node with a parent, and which are first children."""
    apart = 1 << k
    return apart, (F.col("n") > apart) & (F.col("pos") % apart == 0), F.col("pos").bitwiseAND(F.lit(apart)) == 0


def _climb(nodes: DataFrame, bits: int) -> DataFrame:
    """Add each node's sibling on every level, and turn ``node`` into the top of its block, on the block's first row."""
    near, nodes = _near(), nodes.withColumn("block", F.shiftright("pos", bits))
    for k in range(bits):
        apart, stands, first = _level(k)
        sibling = F.when(first, F.lead("node", apart).over(near)).otherwise(F.lag("node", apart).over(near))
        parent = F.when(first, F.sha2(F.concat("node", F.coalesce(f"sibling_{k}", F.lit(""))), 256))
        nodes = nodes.withColumn(f"sibling_{k}", F.when(stands, sibling))
        nodes = nodes.withColumn("node", F.when(stands, parent).otherwise(F.col("node")))
    return nodes


def _descend(climbed: DataFrame, bits: int) -> DataFrame:
    """Each node's ``path`` to the top of its block: its sibling, and then the path of its parent."""
    near = _near()
    paths = climbed.withColumn("path", F.when(F.col("pos") % (1 << bits) == 0, F.lit("")))
    for k in reversed(range(bits)):
        apart, stands, first = _level(k)
        sibling = F.col(f"sibling_{k}")
        step = F.when(sibling.isNull(), F.lit("=")).otherwise(F.concat(F.when(first, F.lit(">")).otherwise(F.lit("<")), sibling))
        parent = F.when(first, F.col("path")).otherwise(F.lag("path", apart).over(near))
        paths = paths.withColumn("path", F.when(stands, F.concat(step, parent)).otherwise(F.col("path"))).drop(f"sibling_{k}")
    return paths.select("group", "block", "pos", "own", "path")


def _joined_groups(tops: DataFrame, work: Workspace, bits: int) -> DataFrame:
    """The way from each group's subroot to the root; the subroots are numbered in the order of their groups."""
    subroots = work.parquet(tops.select(F.lit("").alias("group"), F.struct("group", "own", "node").alias("own"), "node"), "subroots")
    numbered = _numbered(subroots, ["own.group"], work, "groups")
    root = lambda top: top.select("group", "pos", "own", F.lit("").alias("path"), F.struct(F.col("node").alias("root")).alias("top"))
    return _proofs(numbered, _largest(numbered), work, bits, "subroots-up", root).select(
        "own.group", F.lit(0).cast("long").alias("pos"), "own.own", "path", F.struct(F.col("own.node").alias("subroot"), "top.root").alias("top")
    )
