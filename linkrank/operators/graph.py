"""Link-graph operators over a triple table ``(s, p, o[, g])``.

The link graph of a triple table is chosen by one predicate term (with angle
brackets).  ``L`` below is the link triples, repeats kept:

* classic pages ``U``: every subject of the table plus every link target;
* normalized pages ``V``: every endpoint of a link;
* ``E``: distinct ``(s, o)`` pairs of ``L``.

Terms compare exactly as written.  Aggregations group on the full key so hot
pages are combined map-side before any shuffle.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from linkrank.functions.terms import is_literal


def triple_pattern(triples: DataFrame, s: str | None = None, p: str | None = None, o: str | None = None) -> DataFrame:
    """Rows whose bound positions equal the given terms; ``None`` matches anything."""
    out = triples
    for name, term in (("s", s), ("p", p), ("o", o)):
        if term is not None:
            out = out.where(F.col(name) == F.lit(term))
    return out.select("s", "p", "o")


def _is_link(predicate: str | Column) -> Column:
    return F.col("p") == (predicate if isinstance(predicate, Column) else F.lit(predicate))


def link_triples(triples: DataFrame, predicate: str | Column) -> DataFrame:
    """``L``: the triples whose predicate is exactly ``predicate``.

    ``predicate`` is a term, or a column holding each row's link predicate.
    """
    return triples.where(_is_link(predicate))


def subjects(triples: DataFrame) -> DataFrame:
    return triples.select(F.col("s").alias("page")).distinct()


def link_targets(triples: DataFrame, predicate: str) -> DataFrame:
    return link_triples(triples, predicate).select(F.col("o").alias("page")).distinct()


def edge_pairs(triples: DataFrame, predicate: str) -> DataFrame:
    """``(src, dst)`` for every link triple, repeats kept."""
    return link_triples(triples, predicate).select(F.col("s").alias("src"), F.col("o").alias("dst"))


def distinct_edges(triples: DataFrame, predicate: str) -> DataFrame:
    """``E``: one ``(src, dst)`` per distinct link; self-links stay."""
    return edge_pairs(triples, predicate).distinct()


def page_universe(triples: DataFrame, predicate: str) -> DataFrame:
    """``U``: all subjects plus all link targets, the pages of the classic family."""
    targets = link_triples(triples, predicate).select(F.col("o").alias("page"))
    return triples.select(F.col("s").alias("page")).union(targets).distinct()


def link_endpoints(triples: DataFrame, predicate: str) -> DataFrame:
    """``V``: every subject or object of a link, the pages of the normalized family."""
    links = link_triples(triples, predicate)
    return links.select(F.col("s").alias("page")).union(links.select(F.col("o").alias("page"))).distinct()


def _page_roles(triples: DataFrame, predicate: str | Column, by: list[str] | None = None) -> DataFrame:
    """Each page of ``U`` with its part in the link graph, from one scan of the triples.

    ``subject``, ``source`` and ``target`` say whether the page is any triple's subject,
    a link's source and a link's target.  ``copies``, ``links`` and ``self`` count its
    outgoing link triples, distinct links and links to itself.
    """
    by = list(by or [])
    groups = (
        triples.select(*by, "s", F.when(_is_link(predicate), F.col("o")).alias("o"))
        .groupBy(*by, "s", "o")
        .agg(F.count(F.lit(1)).alias("copies"))
    )
    is_link, none = F.col("o").isNotNull(), F.lit(0).cast("long")
    as_subject = F.struct(
        F.col("s").alias("page"),
        F.lit(True).alias("subject"),
        is_link.alias("source"),
        F.lit(False).alias("target"),
        F.when(is_link, F.col("copies")).otherwise(none).alias("copies"),
        F.coalesce(F.col("s") == F.col("o"), F.lit(False)).alias("self"),
    )
    as_target = F.struct(
        F.col("o").alias("page"),
        F.lit(False).alias("subject"),
        F.lit(False).alias("source"),
        F.lit(True).alias("target"),
        none.alias("copies"),
        F.lit(False).alias("self"),
    )
    return (
        groups.select(*by, F.explode(F.array(as_subject, as_target)).alias("role"))
        .select(*by, "role.*")
        .where(F.col("page").isNotNull())
        .groupBy(*by, "page")
        .agg(
            F.bool_or("subject").alias("subject"),
            F.bool_or("source").alias("source"),
            F.bool_or("target").alias("target"),
            F.sum("copies").alias("copies"),
            F.count_if("source").alias("links"),
            F.count_if("self").alias("self"),
        )
    )


def dangling_pages(triples: DataFrame, predicate: str) -> DataFrame:
    """Pages of ``U`` without an out-link; the classic family drops their rank."""
    return _page_roles(triples, predicate).where("NOT source").select("page")


def unlinked_pages(triples: DataFrame, predicate: str) -> DataFrame:
    """Pages of ``U`` that nothing links to; they keep only the teleport rank."""
    return _page_roles(triples, predicate).where("NOT target").select("page")


def initial_ranks(triples: DataFrame, predicate: str) -> DataFrame:
    """Every classic page with the starting rank 1.0."""
    return page_universe(triples, predicate).select("page", F.lit(1.0).alias("rank"))


def adjacency(triples: DataFrame, predicate: str) -> DataFrame:
    """Per source, its distinct targets as one list sorted by code point."""
    return (
        distinct_edges(triples, predicate)
        .groupBy("src")
        .agg(F.array_sort(F.collect_list("dst")).alias("targets"))
    )


def _pair_counts(triples: DataFrame, predicate: str) -> DataFrame:
    """``(src, dst, copies)``: distinct links with the number of link triples behind each."""
    return edge_pairs(triples, predicate).groupBy("src", "dst").agg(F.count(F.lit(1)).alias("copies"))


def out_degree(triples: DataFrame, predicate: str) -> DataFrame:
    """Per source: distinct targets (classic divisor) and link triples (normalized divisor)."""
    return (
        _pair_counts(triples, predicate)
        .groupBy("src")
        .agg(F.count(F.lit(1)).alias("out_degree"), F.sum("copies").alias("link_rows"))
    )


def in_degree(triples: DataFrame, predicate: str) -> DataFrame:
    """Per link target: distinct sources and link triples pointing at it."""
    return (
        _pair_counts(triples, predicate)
        .groupBy("dst")
        .agg(F.count(F.lit(1)).alias("in_links"), F.sum("copies").alias("in_link_rows"))
        .withColumnRenamed("dst", "page")
    )


def self_links(triples: DataFrame, predicate: str) -> DataFrame:
    """Pages that link to themselves, with the number of such link triples."""
    links = link_triples(triples, predicate)
    return (
        links.where(F.col("s") == F.col("o"))
        .groupBy(F.col("s").alias("page"))
        .agg(F.count(F.lit(1)).alias("rows"))
    )


def repeated_links(triples: DataFrame, predicate: str) -> DataFrame:
    """Links stored more than once, with the number of copies and of graphs holding them.

    The default graph (null ``g``) counts as one graph of its own.
    """
    links = link_triples(triples, predicate)
    return (
        links.groupBy(F.col("s").alias("src"), F.col("o").alias("dst"))
        .agg(
            F.count(F.lit(1)).alias("copies"),
            (F.count_distinct("g") + F.max(F.col("g").isNull().cast("int"))).alias("graphs"),
        )
        .where(F.col("copies") >= 2)
    )


def literal_link_targets(triples: DataFrame, predicate: str) -> DataFrame:
    """Literal objects of the link predicate, with link triples and distinct sources."""
    links = link_triples(triples, predicate).where(is_literal(F.col("o")))
    per_pair = links.groupBy("o", "s").agg(F.count(F.lit(1)).alias("copies"))
    return per_pair.groupBy("o").agg(F.sum("copies").alias("rows"), F.count(F.lit(1)).alias("sources"))


def graph_counts(triples: DataFrame, predicate: str | Column, by: list[str] | None = None) -> DataFrame:
    """Sizes of the link graph in one row (or one row per ``by`` group).

    pages = |U|, subjects, link_triples = |L|, distinct_links = |E|,
    link_endpoints = |V|, self_links = self-loops in ``E``.  All come from the
    pages' roles, so the triples are read once.
    """
    by = list(by or [])
    roles = _page_roles(triples, predicate, by)
    total = lambda name: F.coalesce(F.sum(name), F.lit(0)).cast("bigint")
    counts = [
        F.count(F.lit(1)).alias("pages"),
        F.count_if("subject").alias("subjects"),
        total("copies").alias("link_triples"),
        total("links").alias("distinct_links"),
        F.count_if(F.col("source") | F.col("target")).alias("link_endpoints"),
        total("self").alias("self_links"),
    ]
    return roles.groupBy(*by).agg(*counts) if by else roles.agg(*counts)


def predicate_counts(triples: DataFrame, by: list[str]) -> DataFrame:
    """Per group and predicate: triples, distinct subjects and distinct objects."""
    return triples.groupBy(*by, "p").agg(
        F.count(F.lit(1)).alias("triples"),
        F.count_distinct("s").alias("subjects"),
        F.count_distinct("o").alias("objects"),
    )


@dataclass
class PropertyGraph:
    """Pages numbered with bigint ids, and every link triple expressed through them."""

    vertices: DataFrame  # (id, page)
    edges: DataFrame  # (src_id, dst_id, src, dst), one row per link triple


#: Pages with more links to them than one in so many of all links are joined in parts.
HOT_SHARE = 10_000


def _joined_in_parts(links: DataFrame, term: str, pages: DataFrame, hot: DataFrame) -> DataFrame:
    """Join ``links`` with ``pages`` (``page`` and more) on column ``term``.

    ``hot`` lists the pages that very many links have there, with the parts to split them
    into: at most ``HOT_SHARE`` rows, so it may go to every task.
    """
    parts = F.coalesce("_parts", F.lit(1).cast("long"))
    dealt = links.join(F.broadcast(hot.withColumnRenamed("page", term)), term, "left")
    dealt = dealt.withColumn("_part", F.pmod(F.xxhash64(*links.columns), parts)).drop("_parts")
    every = F.explode(F.sequence(F.lit(0).cast("long"), parts - 1)).alias("_part")
    spread = pages.join(F.broadcast(hot), "page", "left").select(*pages.columns, every).withColumnRenamed("page", term)
    return dealt.join(spread, [term, "_part"]).drop("_part")


def _hot_pages(counts: DataFrame, side: str, links: int, part_links: int) -> DataFrame:
    """Pages with more than ``part_links`` links on one side (``out`` or ``in``), and the parts that makes."""
    least = max(part_links, links // HOT_SHARE)
    return counts.where(F.col(side) > least).select("page", F.ceil(F.col(side) / least).alias("_parts"))


def end_counts(links: DataFrame, source: str, target: str, name: str) -> DataFrame:
    """``out`` and ``in``, the numbers of links from and to each end, in column ``name``; one scan."""
    end = lambda column, out: F.struct(F.col(column).alias(name), F.lit(out).alias("from"))
    ends = links.select(F.inline(F.array(end(source, True), end(target, False))))
    return ends.groupBy(name).agg(F.count_if("from").alias("out"), F.count_if(~F.col("from")).alias("in"))


def numbered_links(triples: DataFrame, predicate: str, workspace, part_links: int = 100_000) -> PropertyGraph:
    """Number the link endpoints, and express every distinct link through the ids.

    ``edges`` has ``copies`` beside the ids and terms.  The triples are read once, into a
    written table of distinct links.  A page that a large share of all links point to, or
    come from, is joined in parts of some ``part_links`` links, so no task holds them all.
    """
    links = workspace.parquet(link_triples(triples, predicate).groupBy("s", "o").agg(F.count(F.lit(1)).alias("copies")), "distinct-links")
    counts = end_counts(links, "s", "o", "page")
    vertices = workspace.parquet(counts.withColumn("id", F.monotonically_increasing_id()), "vertices")
    count, pages = links.count(), vertices.select("id", "page")
    edges = _joined_in_parts(links, "s", pages.withColumnRenamed("id", "src_id"), _hot_pages(vertices, "out", count, part_links))
    edges = _joined_in_parts(edges, "o", pages.withColumnRenamed("id", "dst_id"), _hot_pages(vertices, "in", count, part_links))
    return PropertyGraph(pages, edges.select("src_id", "dst_id", F.col("s").alias("src"), F.col("o").alias("dst"), "copies"))


def link_contributions(triples: DataFrame, predicate: str, workspace, damping: float = 0.85, part_links: int = 100_000) -> DataFrame:
    """``(src, dst, contribution)``: the rank each distinct link passes on after one classic step.

    Degrees, ranks and links come from one scan, and the links of a hub are joined in parts.
    """
    links = workspace.parquet(edge_pairs(triples, predicate).distinct(), "distinct-links")
    counts = workspace.parquet(end_counts(links, "src", "dst", "page"), "counts")
    hot = _hot_pages(counts, "out", links.count(), part_links)
    first = _joined_in_parts(links, "src", counts.select("page", "out"), hot).groupBy(F.col("dst").alias("page")).agg(F.sum(1 / F.col("out")).alias("mass"))
    passed = (F.lit(1 - damping) + damping * F.coalesce("mass", F.lit(0.0))) / F.col("out")
    shares = counts.where("out > 0").join(first, "page", "left").select("page", passed.alias("contribution"))
    return _joined_in_parts(links, "src", shares, hot).select("src", "dst", "contribution")


def property_graph(triples: DataFrame, predicate: str, workspace) -> PropertyGraph:
    """Number the link endpoints and express every link triple through the ids, repeats kept."""
    graph = numbered_links(triples, predicate, workspace)
    repeated = graph.edges.withColumn("copy", F.explode(F.sequence(F.lit(1).cast("long"), "copies")))
    return PropertyGraph(graph.vertices, repeated.select("src_id", "dst_id", "src", "dst"))
