"""A search index over the names of pages, each word's pages from highest to lowest rank."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linkrank.functions.terms import is_literal, literal_text
from linkrank.operators.results import positions_in_groups

RDFS_LABEL = "<http://www.w3.org/2000/01/rdf-schema#label>"
#: A word: a longest run of letters, marks and digits of any script.
WORD = r"[\p{L}\p{M}\p{N}]+"


def label_words(triples: DataFrame, label: str = RDFS_LABEL) -> DataFrame:
    """``(word, page)``, once for every word in any label of a page, lower-cased."""
    labels = triples.where((F.col("p") == label) & is_literal(F.col("o")))
    words = F.array_distinct(F.transform(F.regexp_extract_all(literal_text(F.col("o")), F.lit(WORD), 0), F.lower))
    return labels.select(F.col("s").alias("page"), F.explode(words).alias("word")).select("word", "page").distinct()


def label_index(triples: DataFrame, ranks: DataFrame, label: str = RDFS_LABEL) -> DataFrame:
    """``word, position, page, rank``: for each word the pages whose labels have it, best first.

    ``ranks`` holds ``page`` and ``rank``; pages without a rank are not listed.  A word that
    a third of all pages carry is sorted and numbered by many tasks, and listed in full.
    """
    ranked = label_words(triples, label).join(ranks.select("page", "rank"), "page").select("word", "page", "rank")
    return positions_in_groups(ranked, ["word"]).select("word", "position", "page", "rank")
