"""Stages of the corpus pipeline over rows whose ids repeat or are missing."""

import random

import corpus_pipeline
from linkrank.llm import repeats
from linkrank.workspace import Workspace

SCHEMA = "doc_id long, text string, source string"


def _some(seed, n):
    rnd = random.Random(seed)
    return " ".join(str(rnd.randrange(10**6)) for _ in range(n))


def _table(spark, scratch, rows):
    spark.createDataFrame(rows, SCHEMA).write.parquet(f"{scratch}/docs")
    return spark.read.parquet(f"{scratch}/docs")


def test_repeats_are_cut_from_the_row_that_has_them(spark):
    shared = _some(1, 60)
    docs = [(1, _some(2, 90) + shared), (1, "short"), (2, shared), (3, _some(3, 80)), (3, _some(3, 80)), (None, shared)]
    found = repeats.without_repeats(spark.createDataFrame(docs, "doc_id long, text string"), Workspace(spark, "test")).collect()
    left = sorted((r["doc_id"] or 0, bytes(r["kept"]).decode()) for r in found)
    assert left == [(0, ""), (1, _some(2, 90)), (1, "short"), (2, ""), (3, ""), (3, "")]


def test_stages_tell_rows_of_one_id_apart(spark, scratch):
    shared = _some(1, 60)
    rows = [(1, _some(2, 90) + shared, "a"), (1, "short", "a"), (2, _some(4, 90) + shared, "a"), (5, _some(5, 50), "a"), (5, _some(5, 50), "a")]
    docs = _table(spark, scratch, rows)
    assert sorted(map(tuple, corpus_pipeline.keep_one_of_each(spark, docs, "").collect())) == sorted(rows[:4])
    cut = corpus_pipeline.cut_repeated_passages(spark, docs, "").collect()
    assert sorted(map(tuple, cut)) == sorted([(1, _some(2, 90), "a"), (1, "short", "a"), (2, _some(4, 90), "a")])


def test_mix_takes_rows_without_an_id(spark, scratch):
    rows = [(None, _some(i, 40), "a") for i in range(5)] + [(7, _some(9, 40), "a"), (7, _some(10, 40), "a")]
    mixed = corpus_pipeline.mix_to_weights(spark, _table(spark, scratch, rows), "").collect()
    assert {tuple(r) for r in mixed} == set(rows)
