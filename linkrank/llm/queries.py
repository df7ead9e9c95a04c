"""The corpus operators over the tables of a folder, with production settings."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linkrank.functions.local import small_table
from linkrank.llm import jaccard, language_model, line_quality, mixing, packing, quality, repeats, toxicity, url_rules, vectors
from linkrank.workspace import Workspace

#: Host, start of the path, and verdict.
URL_RULES = [
    ("com", "/", "allow"),
    ("example.com", "/en/", "block"),
    ("www.example.com", "/en/", "allow"),
    ("net", "/es/", "block"),
    ("net", "/fr/", "block"),
]


def _table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir}/{name}.parquet")


def embedding_near_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of embeddings of one label with a cosine of 0.93 or more."""
    return vectors.similar_vectors(_table(spark, tables_dir, "embeddings"), Workspace(spark, "vectors"), cosine=0.93)


def language_model_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How probable each document is, by models learned from six folds out of seven."""
    held_out = F.crc32(F.col("doc_id").cast("string")) % 7 == 2
    return language_model.score_documents(_table(spark, tables_dir, "documents"), held_out, Workspace(spark, "scores"))


def packed_sequences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's place in training sequences of several lengths."""
    return packing.pack_documents(_table(spark, tables_dir, "documents"))


def shingle_near_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of documents that share 85 percent of their four-word shingles."""
    return jaccard.similar_documents(_table(spark, tables_dir, "documents"), Workspace(spark, "jaccard"), width=4, percent=85)


def source_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many words of each document a mix with weights 1, 2, 3 takes."""
    return mixing.mix_sources(_table(spark, tables_dir, "documents"), Workspace(spark, "mixing"))


def toxicity_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Toxicity of every document, learned from the labelled documents of three folds out of four."""
    docs = _table(spark, tables_dir, "documents").select("doc_id", "text")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 4 == 2
    labels = _table(spark, tables_dir, "labels").where(~held_out).select("doc_id", "toxic")
    scores = toxicity.score_toxicity(docs, toxicity.train(docs, labels, Workspace(spark, "toxicity")), threshold=0.3)
    return scores.select("doc_id", held_out.alias("held_out"), "score", "predicted")


def line_quality_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality of every document by its lines, learned from the labelled documents of four folds out of five."""
    docs = _table(spark, tables_dir, "documents").select("doc_id", "text")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 5 == 0
    labels = _table(spark, tables_dir, "labels").where(~held_out).select("doc_id", "quality")
    scores = line_quality.score_quality(docs, line_quality.train(docs, labels), threshold=0.3)
    return scores.select("doc_id", held_out.alias("held_out"), "score", "predicted")


def quality_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality counts of every document and whether it is kept."""
    judged = quality.judge_quality(
        _table(spark, tables_dir, "documents"), _table(spark, tables_dir, "labels"), Workspace(spark, "quality")
    )
    return judged.select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept")


def url_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Whether each page's URL is allowed or blocked, and by which rule."""
    rules = small_table(spark, URL_RULES, "host string, path string, verdict string")
    return url_rules.judge_urls(_table(spark, tables_dir, "pages").select("page_id", "url"), rules)


def texts_without_repeats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How much of each document repeats 200 bytes found elsewhere, and a digest of the rest."""
    docs = _table(spark, tables_dir, "documents").select("doc_id", "text")
    left = repeats.without_repeats(docs, Workspace(spark, "repeats"), length=200)
    return left.select(
        "doc_id", (F.octet_length("kept") + F.col("n_removed")).cast("long").alias("n_bytes"), "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256")
    )
