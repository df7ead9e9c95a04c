"""Page ids, page roles and graph sizes over a few triples."""

from linkrank.operators import graph as G
from linkrank.operators.pagerank import edge_buckets
from linkrank.plans import store
from linkrank.workspace import Workspace

LINK = "<links>"
TRIPLES = [
    ("<a>", LINK, "<b>"),
    ("<a>", LINK, "<b>"),
    ("<a>", LINK, "<a>"),
    ("<b>", LINK, '"text"'),
    ("<c>", "<name>", '"c"'),
    ("<c>", None, "<a>"),
]


def _triples(spark):
    return spark.createDataFrame(TRIPLES, "s string, p string, o string")


def _pages(frame):
    return sorted(r.page for r in frame.collect())


def test_pages_without_links_out_or_in(spark):
    assert _pages(G.dangling_pages(_triples(spark), LINK)) == ['"text"', "<c>"]
    assert _pages(G.unlinked_pages(_triples(spark), LINK)) == ["<c>"]


def test_graph_sizes(spark):
    counts = G.graph_counts(_triples(spark), LINK).first().asDict()
    assert counts == {"pages": 4, "subjects": 3, "link_triples": 4, "distinct_links": 3, "link_endpoints": 3, "self_links": 1}
    assert set(G.graph_counts(_triples(spark).limit(0), LINK).first()) == {0}


def test_page_roles_read_the_triples_once(spark, data_dir):
    for query in (store.dangling_pages, store.unlinked_pages, store.graph_counts):
        plan = query(spark, str(data_dir / "sf0.001"))._jdf.queryExecution().optimizedPlan().toString()
        assert plan.count("Relation") == 1


def test_property_graph_keeps_every_link(spark):
    found = G.property_graph(_triples(spark), LINK, Workspace(spark, "test-property-graph"))
    pages = {r.id: r.page for r in found.vertices.collect()}
    edges = found.edges.collect()
    assert sorted(pages.values()) == ['"text"', "<a>", "<b>"]
    assert sorted((r.src, r.dst) for r in edges) == sorted((s, o) for s, p, o in TRIPLES if p == LINK)
    assert all((pages[r.src_id], pages[r.dst_id]) == (r.src, r.dst) for r in edges)


def test_labelled_ranks_are_the_normalized_ranks(spark, data_dir):
    folder = str(data_dir / "sf0.001")
    labelled = store.labelled_ranks(spark, folder).collect()
    plain = {r.page: r["rank"] for r in store.pagerank_normalized_fixed(spark, folder).collect()}
    assert len({r.id for r in labelled}) == len(labelled) == len(plain)
    assert all(abs(r["rank"] - plain[r.page]) <= 1e-9 * plain[r.page] for r in labelled)


def testedge_buckets_follow_cores_size_and_runs(spark):
    cores = spark.sparkContext.defaultParallelism
    assert edge_buckets(spark, 1, 1) == 1
    assert edge_buckets(spark, 8 << 20, 1) == cores
    assert edge_buckets(spark, 64 << 30, 3) == 2 * edge_buckets(spark, 64 << 30, 1) > 1000
