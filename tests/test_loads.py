"""Incremental loads, merged graphs and redirects over small made-up dump files."""

import datetime as dt
import random

import pytest
from linkrank.operators.redirects import resolve_redirects
from linkrank.workspace import Workspace

LINK, REDIRECT = "<x:links>", "<x:redirects>"


def _final(page, to):
    seen = []
    while page in to and page not in seen:
        seen.append(page)
        page = to[page]
    return min(seen[seen.index(page) :]) if page in seen else page


def test_redirect_chains_and_cycles(spark):
    rnd = random.Random(3)
    chains = [(f"c{i}", f"c{i + 1}") for i in range(40)] + [(f"d{i}", f"d{(i + 1) % 23}") for i in range(23)]
    wild = [(f"w{rnd.randrange(60)}", f"w{rnd.randrange(60)}") for _ in range(50)]
    for rows in (chains + wild + [("c7", "zz"), ("self", "self"), ("in", "d4"), ("in", "d4")], wild, [("a", "b")], []):
        to = {}
        for page, target in rows:
            to[page] = min(target, to.get(page, target))
        found = resolve_redirects(spark.createDataFrame(rows, "page string, target string"), Workspace(spark, "test")).collect()
        assert len(found) == len(to)
        assert {r["page"]: r["final"] for r in found} == {page: _final(page, to) for page in to}


FILES = "file_id long, path string, dataset string, arrived_at timestamp"
LINES = "file_id long, line_no long, value string"


def _day(n):
    return dt.datetime(2026, 4, n)
