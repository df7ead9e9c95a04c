"""Exact cosine similarity join of embeddings, through a pigeonhole over subspaces.

Unit vectors with a cosine of at least ``c`` lie within squared distance ``2 - 2c``.
After a rotation, the coordinates are split into blocks, and each block gets a share
of that squared distance in proportion to its width.  A pair within the whole budget
is within the share of at least one block, so each block is joined by range on its
own, and what any block finds is verified with the full vectors.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linkrank.llm.groups import components, stand_ins
from linkrank.workspace import Workspace

#: Rows of either side that one task compares at a time.
SIDE_ROWS = 2_000
#: Vectors from which the rotation is learned.
ROTATION_SAMPLE = 4_096


def rotation(sample: np.ndarray, blocks: int) -> np.ndarray:
    """Principal axes of the sample, dealt to the blocks in turn, so each begins with a wide one."""
    axes = np.linalg.eigh(sample.T @ sample)[1][:, ::-1]
    return np.concatenate([axes[:, b::blocks] for b in range(blocks)], axis=1)


def roots(a: np.ndarray, b: np.ndarray, size: int) -> np.ndarray:
    """For nodes 0 to ``size`` - 1 joined by links ``a``-``b``, the smallest node of each one's component."""
    root = np.arange(size)
    while True:
        low = np.minimum(root[a], root[b])
        after = root.copy()
        np.minimum.at(after, a, low)
        np.minimum.at(after, b, low)
        np.minimum.at(after, root[a], low)
        np.minimum.at(after, root[b], low)
        after = after[after]
        if (after == root).all():
            return root
        root = after


def similar_vectors(vectors: DataFrame, work: Workspace, cosine: float = 0.93, blocks: int = 4) -> DataFrame:
    """Link vectors of one label whose cosine is at least ``cosine``; one row per row of ``vectors``.

    ``vectors`` has ``vec_id``, ``embedding`` and ``label``.  Returns ``vec_id``,
    ``n_links`` (other vectors linked directly), ``component_id`` (smallest ``vec_id``
    reachable by links, itself included) and ``kept`` (whether that is the vector
    itself).  Cosines are computed in double precision.  Null labels, and vectors that
    are null, empty, zero or hold a null or non-finite value, link with nothing; nor do
    vectors of different length.  Equal vectors are compared once and counted as often
    as they occur, so a vector copied any number of times costs one comparison.
    """
    ids = vectors.select(F.col("vec_id").cast("long").alias("id"), F.col("label").cast("string").alias("label"), F.col("embedding").cast("array<double>").alias("v"))
    sound = F.expr("label IS NOT NULL AND v IS NOT NULL AND forall(v, x -> x IS NOT NULL AND abs(x) < double('inf')) AND exists(v, x -> x <> 0)")
    usable = work.parquet(
        ids.where("id IS NOT NULL").where(sound).select("*", F.xxhash64("label", "v").alias("a"), F.xxhash64("v", "label", F.lit(1)).alias("b")), "usable"
    )
    behind = stand_ins(usable, work, "behind")
    copies = behind.groupBy("first").agg((F.count("*") + 1).alias("copies")).withColumnRenamed("first", "id")
    single = usable.join(behind, "id", "left_anti").join(copies, "id", "left").select(
        "id", "label", "v", F.size("v").alias("width"), F.coalesce("copies", F.lit(1)).alias("copies")
    )
    samples = single.orderBy(F.xxhash64("id")).limit(ROTATION_SAMPLE).select("width", "v").toPandas()
    turns = {}
    for width, rows in samples.groupby("width"):
        sample = np.stack(rows["v"].to_numpy())
        turns[width] = rotation(sample / np.linalg.norm(sample, axis=1, keepdims=True), min(blocks, width))
    budget = 2 - 2 * cosine

    def turned(frame: pd.DataFrame) -> tuple[np.ndarray, np.ndarray]:
        """Unit vectors and their rotated form; widths the sample lacks stay as they are."""
        unit = np.stack(frame["v"].to_numpy())
        unit = unit / np.linalg.norm(unit, axis=1, keepdims=True)
        turn = turns.get(unit.shape[1])
        return unit, unit if turn is None else unit @ turn

    def bounds(width: int) -> list[tuple[int, int]]:
        parts = np.array_split(np.arange(width), min(blocks, width))
        return [(int(p[0]), int(p[-1]) + 1) for p in parts]

    def slabs(batches):
        """Each vector once per block at home, and once as a guest in each slab within reach."""
        for frame in batches:
            for width, rows in frame.groupby("width"):
                _, coords = turned(rows)
                for block, (low, high) in enumerate(bounds(width)):
                    reach = np.sqrt(budget * (high - low) / width) + 1e-9
                    home = np.floor(coords[:, low] / (2 * reach)).astype(np.int64)
                    for guest, slab in (
                        (False, home),
                        (True, home),
                        (True, np.floor((coords[:, low] - reach) / (2 * reach)).astype(np.int64)),
                        (True, np.floor((coords[:, low] + reach) / (2 * reach)).astype(np.int64)),
                    ):
                        own = np.ones(len(rows), bool) if not guest or slab is home else slab != home
                        yield rows[own].assign(block=block, slab=slab[own], guest=guest)[["id", "label", "v", "width", "copies", "block", "slab", "guest"]]

    spread = single.mapInPandas(slabs, "id long, label string, v array<double>, width int, copies long, block int, slab long, guest boolean")
    spread = work.parquet(spread, "slabs")
    cell = ["label", "width", "block", "slab"]
    # A crowded slab is cut into parts of both sides, and every part of one meets every part of the other.
    sizes = spread.groupBy(*cell).agg(
        F.ceil(F.count_if(~F.col("guest")) / SIDE_ROWS).alias("homes"), F.ceil(F.count_if("guest") / SIDE_ROWS).alias("guests")
    ).where("homes > 0")
    placed = spread.join(sizes, cell)
    part = F.xxhash64("id")
    at_home = placed.where("NOT guest").withColumn("home_part", F.pmod(part, "homes")).withColumn("guest_part", F.explode(F.expr("sequence(0L, guests - 1)")))
    as_guest = placed.where("guest").withColumn("guest_part", F.pmod(part, "guests")).withColumn("home_part", F.explode(F.expr("sequence(0L, homes - 1)")))

    def compare(rows: pd.DataFrame) -> pd.DataFrame:
        home, guest = rows[~rows["guest"]], rows[rows["guest"]]
        if home.empty or guest.empty:
            return pd.DataFrame({"id": [], "links": [], "root": []})
        block = rows["block"].iloc[0]
        (unit, coords), (guest_unit, guest_coords) = turned(home), turned(guest)
        limits = bounds(unit.shape[1])
        near = None
        for b, (low, high) in list(enumerate(limits))[block::-1]:
            x, y = coords[:, low:high], guest_coords[:, low:high]
            far = (x**2).sum(1)[:, None] + (y**2).sum(1) - 2 * x @ y.T
            within = far <= budget * (high - low) / unit.shape[1] + 1e-9
            # A pair that an earlier block finds too is counted there.
            near = within if near is None else near & ~within
        i, j = np.nonzero(near)
        keep = np.concatenate([np.zeros(0, bool), *[(unit[i[s : s + 65536]] * guest_unit[j[s : s + 65536]]).sum(1) >= cosine for s in range(0, len(i), 65536)]])
        i, j = i[keep], j[keep]
        ids, other, weight = home["id"].to_numpy(), guest["id"].to_numpy(), guest["copies"].to_numpy()
        apart = ids[i] != other[j]
        i, j = i[apart], j[apart]
        names, node = np.unique(np.concatenate((ids, other)), return_inverse=True)
        root = names[roots(node[i], node[len(ids) + j], len(names))]
        counts = np.bincount(i, weights=weight[j], minlength=len(ids)).astype(np.int64)
        linked = np.unique(np.concatenate((node[i], node[len(ids) + j])))
        count_of = np.zeros(len(names), np.int64)
        count_of[node[: len(ids)]] = counts
        return pd.DataFrame({"id": names[linked], "links": count_of[linked], "root": root[linked]})

    found = work.parquet(
        at_home.union(as_guest.select(at_home.columns)).groupBy(*cell, "home_part", "guest_part").applyInPandas(compare, "id long, links long, root long"),
        "found",
    )
    links = found.select(F.col("id").alias("a"), F.col("root").alias("b")).union(behind.select("id", "first"))
    grouped = components(links, work, "components")
    counts = found.groupBy("id").agg(F.sum("links").alias("links")).union(copies.select("id", F.col("copies") - 1)).groupBy("id").agg(F.sum("links").alias("links"))
    counts = counts.union(behind.join(counts.withColumnRenamed("id", "first"), "first").select("id", "links"))
    return (
        ids.select("id").join(counts, "id", "left").join(grouped, "id", "left")
        .select(F.col("id").alias("vec_id"), F.coalesce("links", F.lit(0)).cast("long").alias("n_links"), F.coalesce("component", "id").alias("component_id"))
        .withColumn("kept", F.col("vec_id") == F.col("component_id"))
    )
