"""Requested runs: every valid request is ranked, reported and written where it asks."""

import datetime as dt
from dataclasses import replace

import pytest
from test_pagerank import LINK, ROWS, _classic, _normalized

from linkrank.operators import pagerank
from linkrank.operators.pagerank import RankRun

RUN_SCHEMA = (
    "run_id bigint, dataset string, predicate string, family string, mode string, iterations int, "
    "tolerance double, consider_total_pages boolean, top_k int, output_dir string, requested_at timestamp"
)
WHEN = dt.datetime(2026, 1, 1)
PRED = LINK.strip("<>")

# Made-up requests: two share an output folder, one writes nothing, one is invalid.
REQUESTS = [
    (11, "store", PRED, "classic", "fixed", 3, None, False, 2, "out/shared", WHEN),
    (12, "store", PRED, "normalized", "fixed", 4, None, False, 3, "out/shared/", WHEN),
    (13, "store", PRED, "classic", "tolerance", None, 0.01, True, 1, None, WHEN),
    (14, "store", PRED, "normalized", "fixed", 0, None, False, 3, "out/never", WHEN),
]


def _rank_of(o):
    return float(o.split('"')[1])


def test_runs_that_differ_only_in_their_stop_share_steps(spark, monkeypatch):
    triples = spark.createDataFrame(ROWS, "s string, p string, o string")
    settings = {
        1: RankRun("classic", "fixed", iterations=3),
        2: RankRun("classic", "fixed", iterations=7),
        3: RankRun("classic", "tolerance", iterations=None, tolerance=0.01),
        4: RankRun("classic", "fixed", iterations=3, scale_teleport=True),
        5: RankRun("normalized", "fixed", iterations=3),
    }
    taken = []
    advance = pagerank.advance
    monkeypatch.setattr(pagerank, "advance", lambda state, links, rules: taken.append(set(rules)) or advance(state, links, rules))
    result = pagerank.rank_runs(spark, [pagerank.RankJob(key, triples, LINK, run) for key, run in settings.items()], keep_trace=True)
    assert max(map(len, taken)) == 3
    ranks = {}
    for row in result.ranks.collect():
        ranks.setdefault(row["run"], {})[row["page"]] = row["rank"]
    settled, steps = _classic(ROWS, tol=0.01)[:2]
    expected = {1: _classic(ROWS, steps=3)[0], 2: _classic(ROWS, steps=7)[0], 3: settled, 4: _classic(ROWS, steps=3, scale=True)[0], 5: _normalized(ROWS, 3)}
    assert ranks.keys() == expected.keys()
    for key, want in expected.items():
        assert ranks[key] == pytest.approx(want, rel=1e-9)
    assert {key: len(trace) for key, trace in result.trace.items()} == result.steps
