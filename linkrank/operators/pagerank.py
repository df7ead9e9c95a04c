"""PageRank over RDF link graphs, as a Spark driver loop of small plans.

Two families, each for a fixed step count or to a stopping rule:

classic (distinct links ``E``, pages ``U``, ``b = 1 - 0.85`` or ``(1 - 0.85) / N``)
    r_0 = 1.0;  r_{k+1}(v) = b + 0.85 * sum of r_k(u) / deg(u) over (u, v) in E.
    Rank held by pages without out-links is dropped.

normalized (links ``M`` with repeats, pages ``V``)
    fixed:     r_0 = 1.0;  r_{k+1}(v) = 0.15 + 0.85 * sum of r_k(u) / deg(u) over M
    tolerance: r = d_0 = 0.15;  d_{k+1}(v) = 0.85 * sum of d_k(u) / deg(u) over
               rows of M with d_k(u) > t;  r += d_{k+1}; stop when nothing is passed on.
    Ranks are rescaled once at the end to sum to |V|.

Execution plan
--------------
* One scan of each triple table groups it into ``(s, o, copies)`` rows: a
  link pair with its number of copies, or a subject marker (``o`` null).
* Pages get bigint ids, fixed by writing them once.  The loop never touches
  strings; terms come back with one join at the end.
* Links are packed once by the block of pages that they leave, about
  ``hot_source_edges`` to a row, so a hub's links spread over rows.  Each step
  joins the packed ranks of a block to its links in place: the links never move
  again, and what moves is one sum per block and page that it leads to
  (``linkrank/operators/spread.py``).
* Every few steps the rank vector is written as parquet into a workspace below
  ``spark.checkpoint.dir``.  That cuts the lineage and survives executor
  loss; superseded steps are removed.
* Many runs (different graphs, families, settings) share one loop: the rank
  vector is keyed by ``(run, block)``, and only a few scalars per run and block
  reach the driver after each step.  Runs that differ only in when they stop share one vector.
"""

from __future__ import annotations

import logging
import math
import time
import uuid
from dataclasses import dataclass, field, replace

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from linkrank.functions.local import small_table
from linkrank.operators.spread import DAMPING, STATE_SCHEMA, Rule, advance, blocks_of, dealt_to_blocks, first_state, packed_links, page_weights
from linkrank.workspace import Workspace

log = logging.getLogger(__name__)

CLASSIC_TELEPORT = 1 - DAMPING  # 0.15000000000000002 in doubles
NORMALIZED_TELEPORT = 0.15
LEAST_BUCKET_BYTES = 256 << 10
#: Steps that one job takes before it writes the ranks down.
STEPS_PER_JOB = 5

FAMILIES = ("classic", "normalized")
MODES = ("fixed", "tolerance", "fixed_point", "first_page")


class ConvergenceError(RuntimeError):
    """A ranking run met no stopping rule within its step limit."""


@dataclass(frozen=True)
class RankRun:
    """Settings of one ranking run.

    ``mode``:
      * ``fixed``: ``iterations`` steps (classic allows 0, normalized needs 1 or more);
      * ``tolerance``: classic stops at the first step whose largest change over
        all pages is below ``tolerance``; normalized spreads increments above
        ``tolerance`` until none is left;
      * ``fixed_point``: steps until every rank is within ``accuracy`` (relative)
        of the recurrence's limit, using the L1 contraction bound;
      * ``first_page`` (classic): stops at the first step where the first
        page in id order moved less than ``tolerance``.
    """

    family: str = "classic"
    mode: str = "fixed"
    iterations: int | None = 10
    tolerance: float | None = None
    scale_teleport: bool = False
    accuracy: float = 1e-6
    max_iterations: int = 200

    def validate(self) -> None:
        if self.family not in FAMILIES:
            raise ValueError(f"family must be one of {FAMILIES}")
        if self.mode not in MODES:
            raise ValueError(f"mode must be one of {MODES}")
        if self.mode == "fixed":
            low = 0 if self.family == "classic" else 1
            if self.iterations is None or self.iterations < low:
                raise ValueError(f"{self.family} fixed ranking needs at least {low} steps")
        if self.mode in ("tolerance", "first_page"):
            if self.tolerance is None or not self.tolerance > 0 or math.isnan(self.tolerance):
                raise ValueError("tolerance must be above 0")
        if self.mode == "first_page" and self.family != "classic":
            raise ValueError("first_page is a classic stopping rule")
        if self.mode == "fixed_point" and not self.accuracy > 0:
            raise ValueError("accuracy must be above 0")
        if self.scale_teleport and self.family != "classic":
            raise ValueError("only the classic family scales the teleport term")
        if self.max_iterations < 1:
            raise ValueError("max_iterations must be at least 1")


@dataclass
class RankJob:
    """One run of :func:`rank_runs`: a key, the triples, the link predicate term and settings."""

    key: int
    triples: DataFrame
    predicate: str
    settings: RankRun


@dataclass
class StepStats:
    """Statistics of one step of one run; before the first step some are None."""

    step: int
    max_delta: float | None
    l1_delta: float | None
    rank_sum: float | None
    pages: int
    moved: int | None
    first_delta: float | None
    live: int | None


@dataclass
class RankResult:
    """Ranks of every run: ``ranks(run, page, rank, prev)`` plus per-step statistics."""

    ranks: DataFrame
    steps: dict[int, int]
    trace: dict[int, list[StepStats]] = field(default_factory=dict)
    page_counts: dict[int, int] = field(default_factory=dict)
    link_stats: dict[int, dict[str, int]] = field(default_factory=dict)
    unfinished: list[int] = field(default_factory=list)


@dataclass
class Leap:
    """The shorter way of a run to its fixed point.

    After some steps each change is about the same share of the one before, so all changes
    to come add up to a multiple of the last one.  Every other job ends by adding that.  The
    steps after it show how far the ranks are from their limit, whatever was added; once a
    leap gains less than plain steps do, none follows.
    """

    times: float = 0.0
    landed: int = 0
    before: float = math.inf

    def note(self, step: int, changes: list[float]) -> None:
        """Plan the next job by the changes of one that ended with ``step``."""
        if self.times:
            self.times, self.landed, self.before = 0.0, step, changes[-1]
        elif len(changes) > 1 and 0 < changes[-1] < self.before * DAMPING ** len(changes):
            share = min(changes[-1] / changes[-2], DAMPING)
            self.times = share / (1 - share)
        else:
            self.before = 0.0


# Statistics of each block of a rank vector, in the field order of StepStats after ``step``.
_METRICS = ("max", "l1", "sum", "pages", "moved", "first", "live")


def _shared_steps(jobs: list[RankJob], graph_of: dict[int, int], rules: dict[int, Rule]) -> dict[int, int]:
    """For each run the key of the run whose steps it takes, often its own.

    Runs of one graph and rule go through the same ranks and differ only in when they stop.
    One with a fixed number of steps joins any of them; others join those of equal tolerance,
    by which moved pages are counted.  Runs to a fixed point leap, so they go alone.
    """
    lead: dict[int, int] = {}
    first: dict[tuple, int] = {}
    for j in sorted(jobs, key=lambda j: j.settings.mode == "fixed"):
        rule = rules[j.key]
        if j.settings.mode == "fixed_point":
            lead[j.key] = j.key
            continue
        same = (graph_of[j.key], rule.base, rule.spreads)
        exact = (*same, rule.tolerance)
        lead[j.key] = first.setdefault(same if j.settings.mode == "fixed" else exact, j.key)
        first.setdefault(same, j.key)
    return lead


def edge_buckets(spark: SparkSession, link_bytes: int, runs: int) -> int:
    """Buckets of the edge table, so that each step's join fills the cores and fits in their memory.

    A bucket meets the rank rows of every run, so the count grows with the size of
    the grouped link table and with the number of runs.  A graph too small for that
    still gets a bucket per core, unless it would leave less than
    ``LEAST_BUCKET_BYTES`` in each.
    """
    target = _bytes(spark.conf.get("spark.sql.adaptive.advisoryPartitionSizeInBytes", "64m"))
    by_size = math.ceil(link_bytes * (1 + runs) / target)
    by_cores = min(spark.sparkContext.defaultParallelism, math.ceil(link_bytes / LEAST_BUCKET_BYTES))
    most = int(spark.conf.get("spark.sql.sources.bucketing.maxBuckets"))
    return max(1, min(most, max(by_size, by_cores)))


def _bytes(size: str) -> int:
    """A Spark size setting such as ``64m`` or ``67108864b`` in bytes."""
    text = size.strip().lower().removesuffix("b")
    scale = {"k": 1 << 10, "m": 1 << 20, "g": 1 << 30, "t": 1 << 40}
    if text and text[-1] in scale:
        return int(float(text[:-1]) * scale[text[-1]])
    return int(text)


def _link_groups(triples: DataFrame, predicate: str, source: int) -> DataFrame:
    """One scan: ``(source, s, o, copies)`` per distinct link, ``o`` null for a subject marker."""
    is_link = F.col("p") == F.lit(predicate)
    return (
        triples.select("s", F.when(is_link, F.col("o")).alias("o"))
        .groupBy("s", "o")
        .agg(F.count(F.lit(1)).alias("copies"))
        .select(F.lit(source).alias("source"), "s", "o", "copies")
    )


def rank_runs(
    spark: SparkSession,
    jobs: list[RankJob],
    hot_source_edges: int = 1_000_000,
    keep_trace: bool = False,
    checkpoint_every: int = STEPS_PER_JOB,
    link_stats: bool = False,
    keep_unfinished: bool = False,
) -> RankResult:
    """Rank every job in one shared loop and return ``(run, page, rank, prev)``.

    The rank vector is written out every ``checkpoint_every`` steps, which one
    job takes together; per-step statistics come back
    through observations of the job that computes them.  A run that stops inside such a chunk is
    recomputed from the chunk's first table for exactly its step count.

    With ``link_stats``, each run's ``subjects`` (distinct subjects of its
    triples) and ``link_triples`` (triples with its link predicate) are counted
    from the grouped link table the loop writes anyway, so the triples are not
    read a second time.

    ``prev`` is each page's rank one step before the final one (null when no
    step ran).  Raises :class:`ConvergenceError` when a stopping rule is not
    met within ``max_iterations`` steps.  With ``keep_unfinished``, such a run is
    named in ``unfinished`` and has no ranks, and the others go on.
    """
    if not jobs:
        raise ValueError("no ranking runs given")
    if checkpoint_every < 1:
        raise ValueError("checkpoint_every must be at least 1")
    if hot_source_edges < 1:
        raise ValueError("hot_source_edges must be at least 1")
    keys = [j.key for j in jobs]
    if len(set(keys)) != len(keys):
        raise ValueError("run keys must be unique")
    for j in jobs:
        j.settings.validate()

    ws = Workspace(spark, "rank")
    try:
        return _rank(ws, jobs, hot_source_edges, keep_trace, checkpoint_every, link_stats, keep_unfinished)
    except BaseException:
        ws.release_tables()
        ws.remove("")
        raise


def _rank(
    ws: Workspace,
    jobs: list[RankJob],
    hot_source_edges: int,
    keep_trace: bool,
    checkpoint_every: int,
    link_stats: bool,
    keep_unfinished: bool,
) -> RankResult:
    """The shared loop of :func:`rank_runs`, with its tables in ``ws``."""
    spark, keys = ws.spark, [j.key for j in jobs]

    # Link groups: one per distinct (triples, predicate).
    sources: dict[tuple[int, str], int] = {}
    source_frames: list[DataFrame] = []
    for j in jobs:
        skey = (id(j.triples), j.predicate)
        if skey not in sources:
            sources[skey] = len(sources)
            source_frames.append(_link_groups(j.triples, j.predicate, sources[skey]))
    groups = source_frames[0]
    for frame in source_frames[1:]:
        groups = groups.unionByName(frame)
    groups = ws.parquet(groups, "links")
    source_stats: dict[int, dict[str, int]] = {}
    if link_stats:
        # One row per link source (a triple table and predicate), a handful per call.
        for row in groups.groupBy("source").agg(
            F.count_distinct("s").alias("subjects"),
            F.coalesce(F.sum(F.when(F.col("o").isNotNull(), F.col("copies"))), F.lit(0)).alias("link_triples"),
        ).collect():
            source_stats[row["source"]] = {"subjects": row["subjects"], "link_triples": row["link_triples"]}

    # Graphs: one per (source, family).
    graphs: dict[tuple[int, str], int] = {}
    for j in jobs:
        gkey = (sources[(id(j.triples), j.predicate)], j.settings.family)
        graphs.setdefault(gkey, len(graphs))
    graph_rows = [(g, s, fam == "classic") for (s, fam), g in graphs.items()]
    graph_map = F.broadcast(small_table(spark, graph_rows, "graph int, source int, classic boolean"))

    pairs = groups.where(F.col("o").isNotNull())
    by_graph = groups.join(graph_map, "source")
    page_rows = by_graph.where(F.col("classic") | F.col("o").isNotNull()).select("graph", F.col("s").alias("page")).union(
        by_graph.where(F.col("o").isNotNull()).select("graph", F.col("o").alias("page"))
    )
    out_stats = pairs.groupBy("source", "s").agg(
        F.count(F.lit(1)).alias("npairs"), F.sum("copies").alias("nrows")
    )
    # Ids are fixed by this one write; the page count of every graph comes back
    # through an observation of the same job.
    counted = Observation(f"linkrank-pages-{uuid.uuid4().hex}")
    pages = (
        page_rows.distinct()
        .join(graph_map, "graph")
        .join(out_stats.withColumnRenamed("s", "page"), ["source", "page"], "left")
    )
    vertices = ws.parquet(
        dealt_to_blocks(pages, page_rows).select(
            "graph",
            F.monotonically_increasing_id().alias("id"),
            "page",
            "classic",
            F.coalesce("npairs", F.lit(0)).alias("npairs"),
            F.coalesce("nrows", F.lit(0)).alias("nrows"),
        ).observe(counted, *[F.count_if(F.col("graph") == F.lit(g)).alias(f"pages_{g}") for g in graphs.values()]),
        "vertices",
    )
    ids = vertices.select("graph", "page", "id")

    src_v = vertices.select(
        "graph", F.col("page").alias("s"), F.col("id").alias("src_id"), "classic", "npairs", "nrows"
    )
    dst_v = ids.select("graph", F.col("page").alias("o"), F.col("id").alias("dst_id"))
    edge_rows = (
        pairs.join(graph_map.select("graph", "source"), "source")
        .join(src_v, ["graph", "s"])
        .join(dst_v, ["graph", "o"])
        .select(
            "graph",
            "src_id",
            "dst_id",
            F.when(F.col("classic"), F.lit(1.0) / F.col("npairs"))
            .otherwise(F.col("copies") / F.col("nrows"))
            .alias("w"),
        )
    )
    blocks = blocks_of(vertices)
    edges = packed_links(vertices, edge_rows, blocks, ws, hot_source_edges)

    page_counts = {g: counted.get[f"pages_{g}"] for g in graphs.values()}

    rules: dict[int, Rule] = {}
    run_graph: dict[int, int] = {}
    starts, stats0 = {}, {}
    for j in jobs:
        st = j.settings
        g = graphs[(sources[(id(j.triples), j.predicate)], st.family)]
        run_graph[j.key] = g
        n_pages = page_counts.get(g, 0)
        spread = st.family == "normalized" and st.mode == "tolerance"
        if st.family == "classic":
            b = CLASSIC_TELEPORT / n_pages if (st.scale_teleport and n_pages) else CLASSIC_TELEPORT
        else:
            b = 0.0 if spread else NORMALIZED_TELEPORT
        tolerance = float("inf") if st.tolerance is None else float(st.tolerance)
        rules[j.key] = Rule(float(b), spread, tolerance if spread else 0.0, tolerance)
        r0, d0 = (NORMALIZED_TELEPORT, NORMALIZED_TELEPORT) if spread else (1.0, 0.0)
        mine = [block for block in blocks if block[0] == g]
        starts[j.key] = [(j.key, first, pages, r0, d0) for _, _, first, pages, _ in mine]
        if n_pages:
            live = sum(block[4] for block in mine) if spread and d0 > tolerance else 0
            stats0[j.key] = StepStats(0, None, None, n_pages * r0, n_pages, 0, None, live)

    settings = {j.key: j.settings for j in jobs}
    lead = _shared_steps(jobs, run_graph, rules)
    spread_tol = {
        j.key: float(j.settings.tolerance) if (j.settings.family == "normalized" and j.settings.mode == "tolerance") else None
        for j in jobs
    }

    def observed(state: DataFrame) -> tuple[DataFrame, Observation]:
        """Attach the statistics of one rank vector's blocks, gathered by whichever job computes it.

        One list holds them all, so the plan of a step is as short for many runs as for one.
        """
        observation = Observation(f"linkrank-{uuid.uuid4().hex}")
        return state.observe(observation, F.collect_list(F.struct("run", "block", *_METRICS)).alias("blocks")), observation

    def stats_from(observation: Observation, step: int) -> dict[int, StepStats]:
        by_run: dict[int, list] = {}
        for run, _, *stats in sorted(observation.get["blocks"], key=lambda row: (row[0], row[1])):
            by_run.setdefault(run, []).append(stats)
        out = {}
        for run, blocks in by_run.items():
            most, l1, total, pages, moved, first, live = zip(*blocks, strict=True)
            out[run] = StepStats(step, max(most), sum(l1), sum(total), sum(pages), sum(moved), first[0], sum(live))
        return out

    def done(key: int, s: StepStats | None, step: int) -> bool:
        st = settings[key]
        if s is None:  # no pages at all
            return True
        if st.mode == "fixed":
            return step >= st.iterations
        if st.family == "normalized" and st.mode == "tolerance":
            return s.live == 0
        if step == 0:
            return False
        if st.mode == "tolerance":
            return s.max_delta < st.tolerance
        if st.mode == "first_page":
            return s.first_delta < st.tolerance
        # fixed_point: ||r_k - r*||_1 <= 0.85 / 0.15 * ||r_k - r_{k-1}||_1, and every
        # rank is at least the teleport term, so this bounds the relative error.
        floor = NORMALIZED_TELEPORT if st.family == "normalized" else CLASSIC_TELEPORT
        if st.scale_teleport and page_counts.get(run_graph[key]):
            floor = CLASSIC_TELEPORT / page_counts[run_graph[key]]
        goal = 0.25 * st.accuracy * floor
        # Rounding keeps the change of a very large graph above any small bound.  Each step
        # shrinks the distance to the limit by the damping, which bounds the steps as well.
        # A leap ends no further from the limit than 12 times the distance at the start.
        landed = leaps[key].landed
        enough = landed + math.log((24 if landed else 2) * max(s.pages, 1) / goal) / math.log(1 / DAMPING)
        return step >= enough or s.l1_delta * DAMPING / (1 - DAMPING) <= goal

    def chain(
        base: DataFrame, first_step: int, count: int, run_keys: list[int], name: str, leaping: dict[int, float]
    ) -> list[dict[int, StepStats]]:
        """Run ``count`` steps from ``base`` in one job, the last with a leap of those ``leaping``, and write its rank vector."""
        frame, observations = base, []
        for i in range(count):
            steps = {key: replace(rules[key], leap=leaping.get(key, 0.0) if i == count - 1 else 0.0) for key in run_keys}
            frame, obs = observed(advance(frame, edges, steps))
            observations.append(obs)
        frame.write.parquet(ws.path(name))
        return [stats_from(obs, first_step + i) for i, obs in enumerate(observations)]

    finished_at: dict[int, int] = {}
    unfinished: list[int] = []
    final_table: dict[int, str] = {}
    final_stats: dict[int, StepStats | None] = {}
    trace: dict[int, list[StepStats]] = {j.key: [] for j in jobs}
    active = list(keys)
    leaps = {j.key: Leap() for j in jobs if j.settings.mode == "fixed_point"}

    first_state(ws, [row for key in dict.fromkeys(lead.values()) for row in starts[key]]).write.parquet(ws.path("state-0"))
    for key in list(active):
        if done(key, stats0.get(key), 0):
            finished_at[key], final_table[key], final_stats[key] = 0, "state-0", stats0.get(key)
            active.remove(key)

    step = 0
    base_name = "state-0"
    while active:
        started = time.monotonic()
        count = checkpoint_every
        for key in active:
            st = settings[key]
            limit = st.iterations if st.mode == "fixed" else st.max_iterations
            count = min(count, limit - step)
        count = max(count, 1)
        running = list(dict.fromkeys(lead[key] for key in active))
        name = f"state-{step + count}"
        base = spark.read.schema(STATE_SCHEMA).parquet(ws.path(base_name))
        # A trace shows plain steps only.
        leaping = {} if keep_trace else {key: leaps[key].times for key in running if key in leaps and leaps[key].times}
        per_step = chain(base, step + 1, count, running, name, leaping)
        reruns: dict[int, list[int]] = {}
        for i, stats in enumerate(per_step):
            at = step + 1 + i
            for key in list(active):
                s = stats.get(lead[key])
                if keep_trace and s is not None:
                    trace[key].append(replace(s, moved=0) if settings[key].mode == "fixed" else s)
                if done(key, s, at) and not (key in leaping and at == step + count):
                    active.remove(key)
                    finished_at[key], final_stats[key] = at, s
                    last_step = at == step + count
                    # A spreading run stops changing once nothing is passed on.
                    stays = spread_tol[key] is not None
                    if last_step or stays:
                        final_table[key] = name
                    else:
                        reruns.setdefault(at, []).append(key)
                elif settings[key].mode != "fixed" and at >= settings[key].max_iterations:
                    if not keep_unfinished:
                        raise ConvergenceError(f"run {key}: no convergence after {settings[key].max_iterations} steps")
                    active.remove(key)
                    unfinished.append(key)
        for at, run_keys in sorted(reruns.items()):
            rerun_name = f"state-{at}-final-{len(final_table)}"
            chain(base, step + 1, at - step, list(dict.fromkeys(lead[key] for key in run_keys)), rerun_name, {})
            for key in run_keys:
                final_table[key] = rerun_name
        if base_name not in final_table.values():
            ws.remove(base_name)
        log.info("steps %d-%d: %.2fs for %d runs", step + 1, step + count, time.monotonic() - started, len(running))
        step += count
        base_name = name
        if not keep_trace:
            for key in leaps.keys() & set(active):
                leaps[key].note(step, [stats[key].l1_delta for stats in per_step])

    ws.release_tables()
    for scratch in ("edges", "links"):
        ws.remove(scratch)
    if base_name not in final_table.values() and base_name != "state-0":
        ws.remove(base_name)

    # Final ranks: each run from the table holding its last step, rescaled where needed.
    finals = None
    for table_name in sorted(set(final_table.values())):
        runs_here = [(lead[k], k) for k, v in final_table.items() if v == table_name]
        stopped = F.broadcast(small_table(spark, runs_here, "lead bigint, run bigint"))
        state = spark.read.schema(STATE_SCHEMA).parquet(ws.path(table_name)).withColumnRenamed("run", "lead")
        part = state.join(stopped, "lead").select("run", "block", "r", "prev")
        finals = part if finals is None else finals.unionByName(part)
    if finals is None:
        finals = small_table(spark, [], "run bigint, block bigint, r binary, prev binary")
    finals = page_weights(finals)
    factors = []
    for key in finished_at:
        factor = 1.0
        if settings[key].family == "normalized":
            last = final_stats.get(key)
            if last is not None and last.rank_sum:
                factor = last.pages / last.rank_sum
        factors.append((key, settings[key].family == "normalized", factor))
    factor_df = F.broadcast(small_table(spark, factors, "run bigint, rescale boolean, factor double"))
    labelled = (
        finals.join(vertices.select("id", "page"), "id")
        .join(factor_df, "run")
        .select(
            "run",
            "page",
            F.when(F.col("rescale"), F.col("r") * F.col("factor")).otherwise(F.col("r")).alias("rank"),
            "prev",
            "id",
        )
    )
    return RankResult(
        ranks=labelled,
        steps=dict(finished_at),
        trace=trace if keep_trace else {},
        page_counts={k: page_counts.get(run_graph[k], 0) for k in keys},
        link_stats={
            j.key: source_stats.get(sources[(id(j.triples), j.predicate)], {"subjects": 0, "link_triples": 0})
            for j in jobs
        }
        if link_stats
        else {},
        unfinished=unfinished,
    )


def rank_one(
    spark: SparkSession,
    triples: DataFrame,
    predicate: str,
    settings: RankRun,
    hot_source_edges: int = 1_000_000,
    keep_trace: bool = False,
    checkpoint_every: int = STEPS_PER_JOB,
) -> RankResult:
    """Rank a single run; ``ranks`` has run key 0."""
    return rank_runs(spark, [RankJob(0, triples, predicate, settings)], hot_source_edges, keep_trace, checkpoint_every)
