"""From a raw corpus to packed training sequences, stage by stage.

Each stage takes ``(spark, docs, tables_dir)``.  All but the last return the columns
of ``docs``; ``run`` writes what each returns to the shared checkpoint folder, so a
lost executor never costs an earlier stage.  A ``doc_id`` may be null or repeat: stages
tell rows apart by their place in ``docs``, a written table that reads the same each time.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linkrank.llm import jaccard, mixing, packing, quality, repeats
from linkrank.workspace import Workspace


ROW = "__row"


def _numbered(docs: DataFrame) -> DataFrame:
    return docs.withColumn(ROW, F.monotonically_increasing_id())


def _by_row(rows: DataFrame) -> DataFrame:
    """The rows with their number for a ``doc_id``."""
    return rows.drop("doc_id").withColumnRenamed(ROW, "doc_id")


def keep_good_documents(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop the documents that the quality rules reject."""
    rows, labels = _numbered(docs), spark.read.parquet(f"{tables_dir}/labels.parquet")
    labels = labels.join(rows.select("doc_id", ROW), "doc_id").select(F.col(ROW).alias("doc_id"), "quality")
    judged = quality.judge_quality(_by_row(rows), labels, Workspace(spark, "quality"))
    return rows.join(judged.where("NOT kept").select(F.col("doc_id").alias(ROW)), ROW, "left_anti").select(docs.columns)


def keep_one_of_each(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep one document of each group of near duplicates, the one with the smallest id."""
    rows = _numbered(docs)
    groups = jaccard.similar_documents(_by_row(rows), Workspace(spark, "jaccard"), width=5, percent=80)
    members = groups.select(F.col("doc_id").alias(ROW), "component_id").join(rows.select("doc_id", ROW), ROW)
    first = members.groupBy("component_id").agg(F.min(F.struct(F.isnull("doc_id").alias("unnamed"), "doc_id", ROW)).alias("first"))
    return rows.join(first.select(f"first.{ROW}"), ROW, "left_semi").select(docs.columns)


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Cut passages of 200 bytes that occur more than once; drop documents of which nothing is left."""
    rows = _numbered(docs)
    left = repeats.without_repeats(_by_row(rows), Workspace(spark, "repeats"), whole_characters=True)
    changed = left.where("n_removed > 0").select(F.col("doc_id").alias(ROW), F.decode("kept", "UTF-8").alias("__text"))
    text = F.coalesce("__text", "text")
    cut = rows.join(changed, ROW, "left").where("__text IS NULL OR trim(__text) <> ''")
    new = {"text": text} | ({"n_chars": F.length(text).cast(docs.schema["n_chars"].dataType)} if "n_chars" in docs.columns else {})
    return cut.select(*[new.get(c, F.col(c)).alias(c) for c in docs.columns])


def mix_to_weights(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Take each document as often as the mix asks for; one taken in part counts whole from half on."""
    rows = _numbered(docs)
    taken = mixing.mix_sources(rows, Workspace(spark, "mixing"), row=ROW)
    times = taken.select(ROW, F.round(F.col("taken") / F.greatest("size", F.lit(1))).cast("int").alias("__times"))
    return rows.join(times.where("__times > 0"), ROW).withColumn("__copy", F.explode(F.sequence(F.lit(1), "__times"))).select(docs.columns)


def pack_sequences(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Place the documents in training sequences."""
    return packing.pack_documents(docs)


STAGES = [
    ("quality rules", keep_good_documents),
    ("near duplicates", keep_one_of_each),
    ("repeated passages", cut_repeated_passages),
    ("source mix", mix_to_weights),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All stages over the ``documents`` of a folder."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    work = Workspace(spark, "corpus")
    for i, (_, stage) in enumerate(STAGES):
        docs = work.parquet(stage(spark, docs, tables_dir), f"stage-{i}")
    return docs
