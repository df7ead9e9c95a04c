"""Choosing labelled documents to learn from without moving texts."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def labelled_sample(docs: DataFrame, labels: DataFrame, label: str, per_class: int) -> tuple[DataFrame, dict[int, int]]:
    """``doc_id``, ``text`` and ``label`` of a bounded sample, and how many labels of each class there are.

    At most ``per_class`` ids of each class (0 and 1) are chosen from ``labels`` by a hash of
    the id.  Being so few, they go to where the texts are, which are read once and stay.
    """
    wanted = labels.where(F.col(label).isin(0, 1) & F.col("doc_id").isNotNull()).select("doc_id", F.col(label).cast("long").alias("label"))
    totals = {r["label"]: r["count"] for r in wanted.groupBy("label").count().collect()}
    part = lambda value: wanted.where(F.col("label") == value).orderBy(F.xxhash64("doc_id"), "doc_id").limit(per_class)
    chosen = part(0).union(part(1))
    texts = docs.select("doc_id", F.col("text").cast("string").alias("text"))
    return texts.join(F.broadcast(chosen), "doc_id").withColumnRenamed("label", label), totals
