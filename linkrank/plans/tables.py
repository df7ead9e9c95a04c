"""Loading the input tables and the vocabulary of the bundled datasets."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

# Link predicate of the triple store export.
STORE_LINK = "<http://data.example.org/def/references>"
# The hub page most links of the store point at.
STORE_HUB = "<http://data.example.org/id/Reference_Hub>"

# Link predicate of each dump dataset.
DATASET_LINKS = {
    "encyclo": "<http://kb.example.org/ontology/linksTo>",
    "wikimirror": "<https://wiki.example.net/prop/outLink>",
    "commons": "<http://media.example.com/prop/outlink>",
}

# Leads from another name of an encyclo page to the page.
ENCYCLO_REDIRECT = "<http://kb.example.org/ontology/redirectsTo>"


def table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read table ``name`` from the folder of parquet tables ``tables_dir``."""
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")


def store_triples(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The triple store export ``(s, p, o, g)``."""
    return table(spark, tables_dir, "rdf_triples")
