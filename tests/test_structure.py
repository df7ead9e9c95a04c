"""Triangles, distances and components of random small graphs, against plain searches; topics and the label index."""

import random
from itertools import combinations

import pytest
from pyspark.sql import functions as F

from linkrank.functions.terms import literal_text
from linkrank.operators.graph import numbered_links
from linkrank.operators.search import label_index
from linkrank.workspace import Workspace

LINK = "<x:links>"


def _graph(seed, pages, links):
    rnd = random.Random(seed)
    found = [(f"<{rnd.randrange(pages)}>", f"<{rnd.randrange(pages)}>") for _ in range(links)]
    ring = [(f"<r{i}>", f"<r{(i + 1) % 7}>") for i in range(7)] + [("<tail>", "<r0>"), ("<r3>", '"text"'), ("<alone>", "<alone>")]
    return found + ring + found[:5]


def _triples(spark, links):
    rows = [(s, LINK, o) for s, o in links] + [("<0>", "<x:other>", "<only>")]
    return spark.createDataFrame(rows, "s string, p string, o string")


def _distances(links):
    """For each page the distance of every page it leads to."""
    pages, out = sorted({p for link in links for p in link}), {}
    ahead = {p: {o for s, o in links if s == p} for p in pages}
    for page in pages:
        seen, front = {page: 0}, [page]
        while front:
            front = [q for p in front for q in ahead[p] if seen.setdefault(q, seen[p] + 1) == seen[p] + 1 and q != page]
            front = list(dict.fromkeys(front))
        out[page] = seen
    return out


def test_hot_pages_are_joined_in_parts(spark):
    links = [(f"<{i}>", "<hub>") for i in range(50)] + [("<hub>", f"<{i}>") for i in range(60)] + [("<1>", "<2>")]
    graph = numbered_links(_triples(spark, links + links[:3]), LINK, Workspace(spark, "test"), part_links=7)
    names = {r["id"]: r["page"] for r in graph.vertices.collect()}
    edges = graph.edges.collect()
    assert sorted((names[e["src_id"]], names[e["dst_id"]]) for e in edges) == sorted((e["src"], e["dst"]) for e in edges) == sorted(links)
    assert sum(e["copies"] for e in edges) == len(links) + 3 and len(names) == 61


def test_label_index(spark):
    """Made-up labels with escapes, accents and repeated words."""
    label = "<http://www.w3.org/2000/01/rdf-schema#label>"
    rows = [("<a>", label, r'"Big\tbig \"Béb\U000000e9\" x_1"@en'), ("<b>", label, '"BIG 1"'), ("<c>", label, '"big"'), ("<a>", label, '"big"'), ("<d>", label, "<big>"), ("<e>", "<p>", '"big"')]
    ranks = spark.createDataFrame([("<a>", 1.0), ("<b>", 2.0), ("<c>", 1.0), ("<d>", 9.0)], "page string, rank double")
    found = label_index(spark.createDataFrame(rows, "s string, p string, o string"), ranks).collect()
    assert sorted((r["word"], r["position"], r["page"]) for r in found) == [
        ("1", 1, "<b>"), ("1", 2, "<a>"), ("big", 1, "<b>"), ("big", 2, "<a>"), ("big", 3, "<c>"), ("bébé", 1, "<a>"), ("x", 1, "<a>")
    ]
    texts = spark.createDataFrame([(r'"a\\n\n\'"',), ('"',), ("_:b",)], "t string").select(literal_text(F.col("t")))
    assert [r[0] for r in texts.collect()] == ["a\\n\n'", "", None]
