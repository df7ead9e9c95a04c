"""Jobs over the triple store export, each a function of ``(spark, tables_dir)``.

The store's link graph is chosen by ``STORE_LINK``.  Ranking settings follow
the classic programs: damping 0.85, ten steps or tolerance 0.01, teleport
term not scaled unless the job says so.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linkrank.functions.local import small_table
from linkrank.functions.terms import CLASSIC_RANK_PREDICATE, NORMALIZED_RANK_PREDICATE, term_number
from linkrank.operators import graph as G
from linkrank.operators import results as R
from linkrank.operators import search, structure
from linkrank.operators.pagerank import RankJob, RankRun, rank_one, rank_runs
from linkrank.operators.topics import topic_ranks
from linkrank.plans.tables import STORE_HUB, STORE_LINK, store_triples, table
from linkrank.sources.ntriples import read_ntriples, write_ntriples
from linkrank.workspace import Workspace

CLASSIC_10 = RankRun("classic", "fixed", iterations=10)
CLASSIC_10_SCALED = RankRun("classic", "fixed", iterations=10, scale_teleport=True)
CLASSIC_TOL = RankRun("classic", "tolerance", iterations=None, tolerance=0.01)
CLASSIC_TOL_SCALED = RankRun("classic", "tolerance", iterations=None, tolerance=0.01, scale_teleport=True)
NORMALIZED_10 = RankRun("normalized", "fixed", iterations=10)
NORMALIZED_TOL = RankRun("normalized", "tolerance", iterations=None, tolerance=0.01, max_iterations=100_000)
CLASSIC_LIMIT = RankRun("classic", "fixed_point", iterations=None, accuracy=1e-6, max_iterations=100_000)
NORMALIZED_LIMIT = RankRun("normalized", "fixed_point", iterations=None, accuracy=1e-6, max_iterations=100_000)
CLASSIC_FIRST_PAGE_STOP = RankRun("classic", "first_page", iterations=None, tolerance=0.01)


def _ranks(spark: SparkSession, tables_dir: str, settings: RankRun, with_prev: bool = False) -> DataFrame:
    result = rank_one(spark, store_triples(spark, tables_dir), STORE_LINK, settings)
    return result.ranks.select("page", "rank", *(["prev"] if with_prev else []))


# Ranking -------------------------------------------------------------------


def pagerank_fixed(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Classic ranks of every store page after 10 steps."""
    return _ranks(spark, tables_dir, CLASSIC_10)


def pagerank_fixed_scaled(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Classic 10-step ranks with the teleport term divided by the page count."""
    return _ranks(spark, tables_dir, CLASSIC_10_SCALED)


def pagerank_converged(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Classic ranks at the first step where no page moves by 0.01 or more."""
    return _ranks(spark, tables_dir, CLASSIC_TOL)


def pagerank_converged_scaled(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Classic ranks to tolerance 0.01 with the scaled teleport term."""
    return _ranks(spark, tables_dir, CLASSIC_TOL_SCALED)


def pagerank_normalized_fixed(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Normalized ranks of the link endpoints after 10 steps, summing to the page count."""
    return _ranks(spark, tables_dir, NORMALIZED_10)


def pagerank_normalized_converged(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Normalized ranks from spreading increments above 0.01 until none is left."""
    return _ranks(spark, tables_dir, NORMALIZED_TOL)


def pagerank_fixed_point(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Classic ranks at the recurrence's limit, each within 1e-6 relative."""
    return _ranks(spark, tables_dir, CLASSIC_LIMIT)


def pagerank_normalized_fixed_point(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Normalized ranks at the recurrence's limit, rescaled, each within 1e-6 relative."""
    return _ranks(spark, tables_dir, NORMALIZED_LIMIT)


def pagerank_converged_first_page_stop(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Classic ranks stopped when the first page in id order moves less than 0.01.

    This is the stopping rule of the classic tolerance program in effect: it compares
    pages in collection order and stops as soon as the first one passes.
    """
    return _ranks(spark, tables_dir, CLASSIC_FIRST_PAGE_STOP)


def convergence_trace(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per step of the classic run to tolerance 0.01: largest change, rank sum, pages moved."""
    result = rank_one(spark, store_triples(spark, tables_dir), STORE_LINK, CLASSIC_TOL, keep_trace=True)
    rows = [(s.step, s.max_delta, s.rank_sum, s.moved) for s in result.trace.get(0, [])]
    return small_table(spark, rows, "step int, max_delta double, rank_sum double, moved bigint")


def rank_family_comparison(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Classic and normalized 10-step ranks side by side, one row per classic page."""
    triples = store_triples(spark, tables_dir)
    result = rank_runs(spark, [RankJob(0, triples, STORE_LINK, CLASSIC_10), RankJob(1, triples, STORE_LINK, NORMALIZED_10)])
    return result.ranks.groupBy("page").agg(
        F.max(F.when(F.col("run") == 0, F.col("rank"))).alias("classic_rank"),
        F.max(F.when(F.col("run") == 1, F.col("rank"))).alias("normalized_rank"),
    ).where(F.col("classic_rank").isNotNull())


def pagerank_personalized(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every page's closeness to each topic that has a seed page in the store; 0 where no links lead."""
    seeds, work = table(spark, tables_dir, "topic_seeds"), Workspace(spark, "topics")
    reached, pages = topic_ranks(store_triples(spark, tables_dir), STORE_LINK, seeds, work)
    # Topics are names that people give: a short list, which every page takes along.
    topics = [r["topic"] for r in reached.select("topic").distinct().orderBy("topic").collect()]
    none = pages.select(F.explode(F.array(*map(F.lit, topics)).cast("array<string>")).alias("topic"), "page", F.lit(0.0).alias("rank"))
    return reached.union(none).groupBy("topic", "page").agg(F.max("rank").alias("rank"))


def label_search_index(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For each word of the page labels, its pages from highest to lowest classic rank."""
    return search.label_index(store_triples(spark, tables_dir), pagerank_fixed(spark, tables_dir))


# One classic step ------------------------------------------------------------


def link_contributions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rank each distinct link passes on after one classic step: r_1(src) / out_degree(src)."""
    return G.link_contributions(store_triples(spark, tables_dir), STORE_LINK, Workspace(spark, "contributions"))


def incoming_mass(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rank flowing into each linked page along its in-links, after one classic step."""
    return link_contributions(spark, tables_dir).groupBy(F.col("dst").alias("page")).agg(F.sum("contribution").alias("mass"))


def pagerank_step(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One classic update: each page's rank after step 2 next to its rank after step 1."""
    return _ranks(spark, tables_dir, RankRun("classic", "fixed", iterations=2), with_prev=True).select("page", "prev", "rank")


def rank_delta(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Largest change over all pages made by the second classic step, and the 0.01 test."""
    step = pagerank_step(spark, tables_dir)
    largest = F.coalesce(F.max(F.abs(F.col("rank") - F.col("prev"))), F.lit(0.0))
    return step.agg(largest.alias("max_delta")).select("max_delta", (F.col("max_delta") < 0.01).alias("converged"))


# Graph structure ---------------------------------------------------------------


def subjects(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every distinct subject of the store."""
    return G.subjects(store_triples(spark, tables_dir))


def link_targets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every distinct object of the link predicate."""
    return G.link_targets(store_triples(spark, tables_dir), STORE_LINK)


def edge_pairs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Link triples as ``(src, dst)``, every repeat kept."""
    return G.edge_pairs(store_triples(spark, tables_dir), STORE_LINK)


def distinct_edges(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One edge per distinct link."""
    return G.distinct_edges(store_triples(spark, tables_dir), STORE_LINK)


def page_universe(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The classic pages: all subjects plus all link targets."""
    return G.page_universe(store_triples(spark, tables_dir), STORE_LINK)


def dangling_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pages without an out-link."""
    return G.dangling_pages(store_triples(spark, tables_dir), STORE_LINK)


def unlinked_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pages without an in-link."""
    return G.unlinked_pages(store_triples(spark, tables_dir), STORE_LINK)


def initial_ranks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Starting rank 1.0 for every classic page."""
    return G.initial_ranks(store_triples(spark, tables_dir), STORE_LINK)


def adjacency(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each source's sorted list of distinct targets."""
    return G.adjacency(store_triples(spark, tables_dir), STORE_LINK)


def out_degree(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each source's distinct targets and link triples."""
    return G.out_degree(store_triples(spark, tables_dir), STORE_LINK)


def in_degree(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each target's distinct sources and link triples: the hubs."""
    return G.in_degree(store_triples(spark, tables_dir), STORE_LINK)


def self_links(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pages that link to themselves."""
    return G.self_links(store_triples(spark, tables_dir), STORE_LINK)


def repeated_links(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Links stored more than once, which the two families weigh differently."""
    return G.repeated_links(store_triples(spark, tables_dir), STORE_LINK)


def literal_link_targets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Literal objects of the link predicate."""
    return G.literal_link_targets(store_triples(spark, tables_dir), STORE_LINK)


def graph_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sizes of the store's link graph in one row."""
    return G.graph_counts(store_triples(spark, tables_dir), STORE_LINK)


def triple_pattern(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every stored link to the hub page."""
    return G.triple_pattern(store_triples(spark, tables_dir), p=STORE_LINK, o=STORE_HUB)


def property_graph(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Links expressed through integer page ids, one row per link triple."""
    ws = Workspace(spark, "property-graph")
    return G.property_graph(store_triples(spark, tables_dir), STORE_LINK, ws).edges


def link_bowtie(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of pages that reach each other, and where every page lies relative to the largest."""
    return structure.link_regions(store_triples(spark, tables_dir), STORE_LINK, Workspace(spark, "regions"))


def triangle_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The triangles around each page, and how closely its neighbours are linked."""
    return structure.triangle_counts(store_triples(spark, tables_dir), STORE_LINK, Workspace(spark, "triangles"))


def harmonic_centrality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many pages lead to each page within three links, and how near all of them are; estimates."""
    found = structure.harmonic_centrality(store_triples(spark, tables_dir), STORE_LINK, Workspace(spark, "distances"))
    return found.select("page", F.col("within").alias("within_3"), "harmonic")


def labelled_ranks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Normalized 10-step ranks, computed on page ids, with their page terms."""
    result = rank_one(spark, store_triples(spark, tables_dir), STORE_LINK, NORMALIZED_10)
    return result.ranks.select("id", "page", "rank")


# Ordering and rank triples -----------------------------------------------------


def flagship_top_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 20 best pages after 10 classic steps, literal pages included."""
    return R.top_k(pagerank_fixed(spark, tables_dir), 20)


def rank_sort(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All classic 10-step ranks with positions 1..N, best first."""
    return R.rank_positions(pagerank_fixed(spark, tables_dir)).select("position", "page", "rank")


def top_ranked(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 20 best non-literal pages after 10 classic steps, as rank triples."""
    return R.top_rank_triples(pagerank_fixed(spark, tables_dir), 20, CLASSIC_RANK_PREDICATE)


def top_ranked_normalized(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 20 best non-literal pages of the normalized 10-step ranking, as rank triples."""
    return R.top_rank_triples(pagerank_normalized_fixed(spark, tables_dir), 20, NORMALIZED_RANK_PREDICATE)


def rank_triples(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every classic 10-step rank as an ``xsd:double`` rank triple."""
    return R.rank_triples(pagerank_fixed(spark, tables_dir), CLASSIC_RANK_PREDICATE, "literal")


def rank_triples_iri_form(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every classic 10-step rank as a triple with the rank written as an IRI."""
    return R.rank_triples(pagerank_fixed(spark, tables_dir), CLASSIC_RANK_PREDICATE, "iri")


def triples_limit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The first 100 stored triples by ``s``, ``p``, ``o``."""
    return R.triples_limit(store_triples(spark, tables_dir), 100)


# Files ---------------------------------------------------------------------------


def ntriples_write(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the classic 10-step rank triples as N-Triples, replacing the folder, and read it back."""
    out = Workspace(spark, "rank-triples").path("ranks")
    triples = R.rank_triples(pagerank_fixed(spark, tables_dir), CLASSIC_RANK_PREDICATE, "literal")
    write_ntriples(triples.select("s", "p", "o"), out, mode="overwrite")
    back = read_ntriples(spark, out)
    return back.select("s", "p", "o", term_number(F.col("o")).alias("rank"))


def ntriples_roundtrip(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write every stored triple as N-Triples text and read it back."""
    out = Workspace(spark, "store-text").path("triples")
    write_ntriples(store_triples(spark, tables_dir).select("s", "p", "o"), out)
    return read_ntriples(spark, out)
