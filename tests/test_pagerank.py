"""Ranks agree with a plain NumPy evaluation of each recurrence on small built graphs."""

import numpy as np
import pytest

from linkrank.operators.pagerank import ConvergenceError, RankRun, rank_one

LINK = "<http://ex.org/links>"
OTHER = "<http://ex.org/name>"

# A made-up graph with a repeated link, a self-link, a literal target, a page
# with no out-links, a subject with no links at all and a hub.
ROWS = [
    ("<a>", LINK, "<b>"),
    ("<a>", LINK, "<b>"),
    ("<a>", LINK, "<c>"),
    ("<b>", LINK, "<c>"),
    ("<c>", LINK, "<a>"),
    ("<c>", LINK, "<c>"),
    ("<d>", LINK, "<c>"),
    ("<d>", LINK, '"lit"'),
    ("<e>", OTHER, '"E"'),
    ("<f>", LINK, "<hub>"),
    ("<a>", LINK, "<hub>"),
    ("<b>", LINK, "<hub>"),
    ("_:x", LINK, "<hub>"),
    ("<hub>", OTHER, '"H"'),
]


def _triples(spark, rows=ROWS):
    return spark.createDataFrame(rows, "s string, p string, o string")


def _classic(rows, steps=None, tol=None, scale=False):
    links = [(s, o) for s, p, o in rows if p == LINK]
    pages = sorted({s for s, _, _ in rows} | {o for _, o in links})
    edges = sorted(set(links))
    idx = {p: i for i, p in enumerate(pages)}
    deg = np.zeros(len(pages))
    for s, _ in edges:
        deg[idx[s]] += 1
    b = 0.15 / len(pages) if scale else 1 - 0.85
    r = np.ones(len(pages))
    k = 0
    while True:
        nxt = np.full(len(pages), b)
        for s, o in edges:
            nxt[idx[o]] += 0.85 * r[idx[s]] / deg[idx[s]]
        k += 1
        done = (steps is not None and k >= steps) or (tol is not None and np.max(np.abs(nxt - r)) < tol)
        r = nxt
        if done:
            return dict(zip(pages, r)), k


def _normalized(rows, steps):
    links = [(s, o) for s, p, o in rows if p == LINK]
    pages = sorted({s for s, _ in links} | {o for _, o in links})
    idx = {p: i for i, p in enumerate(pages)}
    deg = np.zeros(len(pages))
    for s, _ in links:
        deg[idx[s]] += 1
    r = np.ones(len(pages))
    for _ in range(steps):
        nxt = np.full(len(pages), 0.15)
        for s, o in links:
            nxt[idx[o]] += 0.85 * r[idx[s]] / deg[idx[s]]
        r = nxt
    r = r * len(pages) / r.sum()
    return dict(zip(pages, r))


def _got(result):
    return {row.page: row.rank for row in result.ranks.collect()}


def _assert_close(got, expected, rel=1e-9):
    assert set(got) == set(expected)
    for page, rank in expected.items():
        assert got[page] == pytest.approx(rank, rel=rel), page


@pytest.mark.parametrize("steps", [0, 1, 10])
def test_classic_fixed(spark, steps):
    result = rank_one(spark, _triples(spark), LINK, RankRun("classic", "fixed", iterations=steps))
    if steps == 0:
        expected = {p: 1.0 for p in _classic(ROWS, steps=1)[0]}
    else:
        expected, _ = _classic(ROWS, steps=steps)
    _assert_close(_got(result), expected)


def test_classic_fixed_scaled(spark):
    result = rank_one(spark, _triples(spark), LINK, RankRun("classic", "fixed", iterations=10, scale_teleport=True))
    _assert_close(_got(result), _classic(ROWS, steps=10, scale=True)[0])


def test_classic_tolerance(spark):
    result = rank_one(spark, _triples(spark), LINK, RankRun("classic", "tolerance", iterations=None, tolerance=0.01))
    expected, k = _classic(ROWS, tol=0.01)
    _assert_close(_got(result), expected)
    assert result.steps[0] == k


def test_normalized_fixed(spark):
    result = rank_one(spark, _triples(spark), LINK, RankRun("normalized", "fixed", iterations=10))
    _assert_close(_got(result), _normalized(ROWS, 10))


def test_fixed_point_is_the_limit(spark):
    result = rank_one(spark, _triples(spark), LINK, RankRun("classic", "fixed_point", iterations=None, accuracy=1e-8))
    _assert_close(_got(result), _classic(ROWS, steps=400)[0], rel=1e-7)


def test_hot_source_salting_gives_same_ranks(spark):
    """A source with many links is split over salt buckets; ranks must not change."""
    rows = ROWS + [("<hub>", LINK, f"<t{i}>") for i in range(50)] + [(f"<t{i}>", LINK, "<hub>") for i in range(50)]
    plain = rank_one(spark, _triples(spark, rows), LINK, RankRun("classic", "fixed", iterations=5))
    salted = rank_one(spark, _triples(spark, rows), LINK, RankRun("classic", "fixed", iterations=5), hot_source_edges=4)
    _assert_close(_got(salted), _got(plain))
    _assert_close(_got(plain), _classic(rows, steps=5)[0])


def test_empty_graph(spark):
    empty = spark.createDataFrame([], "s string, p string, o string")
    assert rank_one(spark, empty, LINK, RankRun("classic", "fixed", iterations=3)).ranks.count() == 0


def test_settings_are_checked():
    with pytest.raises(ValueError):
        RankRun("normalized", "fixed", iterations=0).validate()
    with pytest.raises(ValueError):
        RankRun("classic", "tolerance", iterations=None, tolerance=0.0).validate()
    with pytest.raises(ValueError):
        RankRun("sideways").validate()


def _classic_sequence(rows, steps):
    """Classic rank vectors r_0 .. r_steps by page."""
    seq = [{p: 1.0 for p in _classic(rows, steps=1)[0]}]
    for k in range(1, steps + 1):
        seq.append(_classic(rows, steps=k)[0])
    return seq


@pytest.mark.parametrize("tol", [0.2, 0.01])
def test_first_page_stop(spark, tol):
    """Stops at the first step where the page with the smallest id moved less than the tolerance."""
    result = rank_one(spark, _triples(spark), LINK, RankRun("classic", "first_page", iterations=None, tolerance=tol))
    rows = result.ranks.collect()
    first = min(rows, key=lambda r: r.id).page
    seq = _classic_sequence(ROWS, 60)
    k = next(i for i in range(1, len(seq)) if abs(seq[i][first] - seq[i - 1][first]) < tol)
    assert result.steps[0] == k
    _assert_close({r.page: r.rank for r in rows}, seq[k])
    _assert_close({r.page: r.prev for r in rows}, seq[k - 1])


def test_fixed_runs_have_no_step_limit_and_failures_leave_nothing(spark):
    triples = spark.createDataFrame(ROWS, "s string, p string, o string")
    long = rank_one(spark, triples, LINK, RankRun("classic", "fixed", iterations=3, max_iterations=2))
    assert long.steps == {0: 3}
    before = {t.name for t in spark.catalog.listTables()}
    with pytest.raises(ConvergenceError):
        rank_one(spark, triples, LINK, RankRun("classic", "tolerance", iterations=None, tolerance=1e-12, max_iterations=2))
    assert {t.name for t in spark.catalog.listTables()} == before


def test_fixed_point_ends_within_its_step_bound(spark):
    triples = spark.createDataFrame(ROWS, "s string, p string, o string")
    # log(2 * 9 pages / (0.25 * 0.9 * 0.15)) / log(1 / 0.85) is 38.7.
    run = RankRun("classic", "fixed_point", iterations=None, accuracy=0.9, max_iterations=100)
    assert rank_one(spark, triples, LINK, run).steps[0] <= 39


def test_fixed_point_takes_fewer_steps_than_plain_ones_need(spark):
    """Made-up links without a pattern: plain steps come 0.85 times closer each, which takes over 150 of them."""
    rows = [(f"<{i}>", LINK, f"<{(i * i * k + 7 * k) % 211}>") for i in range(211) for k in (1, 2, 3, 5)]
    result = rank_one(spark, _triples(spark, rows), LINK, RankRun("classic", "fixed_point", iterations=None, accuracy=1e-8))
    _assert_close(_got(result), _classic(rows, steps=300)[0], rel=1e-8)
    assert result.steps[0] < 100


def test_fixed_point_of_a_graph_that_swings(spark):
    """Made-up links between two sides only, where changes turn their sign at every step."""
    rows = [(f"<a{i}>", LINK, "<hub>") for i in range(40)] + [("<hub>", LINK, f"<a{i}>") for i in range(40)]
    result = rank_one(spark, _triples(spark, rows), LINK, RankRun("classic", "fixed_point", iterations=None, accuracy=1e-4))
    _assert_close(_got(result), _classic(rows, steps=400)[0], rel=1e-4)
