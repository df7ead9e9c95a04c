"""Helpers for grouping linked rows without gathering a group in one place."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linkrank.workspace import Workspace


def shared_keys(rows: DataFrame) -> DataFrame:
    """Rows ``(key, id)``, both long, whose key other rows have as well.

    The rows are sorted by key and id across the cluster and each partition is read
    as a stream, so a key that a third of all rows have spreads over many tasks and is
    held by none.  The first and last key of a partition are always kept, because the
    neighbouring partitions may go on with them; a caller counts again what it needs.
    ``rows`` is read twice, so it should be a written table.
    """

    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, before = None, None
        for batch in batches:
            if batch.num_rows == 0:
                continue
            if held is not None:
                batch = pa.Table.from_batches([held, batch]).combine_chunks().to_batches()[0]
            key = batch.column(0).to_numpy(zero_copy_only=False)
            same = key[1:] == key[:-1]
            shared = np.concatenate(([before is None or before == key[0]], same[:-1])) | same if len(same) else same
            # The last row waits for the batch that follows it.
            last = batch.num_rows - 1
            yield batch.slice(0, last).filter(pa.array(shared, pa.bool_()))
            held, before = batch.slice(last), key[-2] if last else before
        if held is not None:
            yield held

    partitions = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return (
        rows.select("key", "id").repartitionByRange(partitions, "key", "id")
        .sortWithinPartitions("key", "id").mapInArrow(keep, "key long, id long")
    )


def components(links: DataFrame, work: Workspace, name: str) -> DataFrame:
    """``(id, component)`` for every end of the links ``(a, b)``; the component is its smallest id.

    Each round ties all neighbours of an id to the smallest of them, first those above
    it, then those below it, until every id hangs on its component's smallest.  The
    rounds grow with the logarithm of the longest chain.  Each is written to the
    shared folder, so a lost executor costs at most one round.
    """
    edges, step = links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(), 0
    while True:
        both = edges.union(edges.select("b", "a"))
        least = both.groupBy("a").agg(F.min("b").alias("m")).select("a", F.least("a", "m").alias("m"))
        above = both.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("m").alias("b")).distinct()
        least = above.groupBy("a").agg(F.min("b").alias("m"))
        below = above.join(least, "a").where("b <> m").select(F.col("b").alias("a"), F.col("m").alias("b"))
        edges = work.parquet(below.union(least).distinct(), f"{name}-{step}")
        if step:
            work.remove(f"{name}-{step - 1}")
        step += 1
        ups = edges.select(F.col("a").alias("id"), F.lit(1).alias("up")).union(edges.select("b", F.lit(0)).distinct())
        unfinished = ups.groupBy("id").agg(F.sum("up").alias("ups"), F.min("up").alias("least"))
        if unfinished.where("ups > 1 OR (ups = 1 AND least = 0)").isEmpty():
            return edges.toDF("id", "component").union(edges.select("b", "b").distinct())


def stand_ins(rows: DataFrame, work: Workspace, name: str) -> DataFrame:
    """``(id, first)`` for rows ``(id, a, b)`` whose digest ``(a, b)`` an earlier id has too."""
    digest = F.xxhash64("a", "b")
    met = shared_keys(rows.select(digest.alias("key"), "id")).select("id").distinct()
    equal = work.parquet(rows.join(met, "id"), f"{name}-equal")
    firsts = equal.groupBy("a", "b").agg(F.min("id").alias("first"))
    found = work.parquet(equal.join(firsts, ["a", "b"]).where("id <> first").select("id", "first").distinct(), name)
    work.remove(f"{name}-equal")
    return found
