"""Mixing sources to target weights as a min-cost flow.

A document may belong to several sources.  Documents with the same set of sources
form a pattern.  Words flow from patterns to the quotas of their sources; taking a
pattern's words a second or third time costs more each time, so repeats are spread
as thinly as the quotas allow.  The flow runs over patterns and sources only, of
which there are few; which documents are taken, and how often, follows from a seeded
hash, through sums that Spark computes.
"""

from __future__ import annotations

from collections import defaultdict

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from linkrank.functions.local import small_table
from linkrank.llm.text import word_count
from linkrank.workspace import Workspace

#: Steps of the seeded draw; two levels of so many steps each.
STEPS = 1 << 12


def capped_targets(sizes: dict, weights: dict, total: float, most: float) -> dict:
    """Share ``total`` by weight; no target above ``most`` times its source's size.

    What exceeds a cap is shared again among the sources below theirs.
    """
    capped: dict = {}
    while True:
        open_ = [s for s in sizes if s not in capped]
        left, weight = total - sum(capped.values()), sum(weights[s] for s in open_)
        over = [s for s in open_ if weight and left * weights[s] / weight > most * sizes[s]]
        if not over:
            return capped | {s: left * weights[s] / weight if weight else 0.0 for s in open_}
        capped |= {s: float(most * sizes[s]) for s in over}


def route(capacity: dict, quotas: dict, repeats: int) -> dict:
    """Words each pattern gives, ``{pattern: words}``, by successive cheapest augmenting paths.

    ``capacity`` maps patterns (tuples of sources) to words, ``quotas`` maps sources to
    wanted words.  A pattern can give its capacity ``repeats`` times, and each word
    costs the number of passes before its own, so the cost is convex.  A path to a
    quota is a member pattern that gives more, or one that hands over words it sends
    to another source, which then draws on a further pattern.
    """
    sent: dict = defaultdict(int)
    given: dict = defaultdict(int)
    members = defaultdict(list)
    for pattern in capacity:
        for source in pattern:
            members[source].append(pattern)
    for wanting, quota in quotas.items():
        need = round(quota)
        while need > 0:
            back, queue = {("source", wanting): None}, [("source", wanting)]
            for node in queue:
                kind, at = node
                if kind == "source":
                    steps = [("pattern", p) for p in members[at]]
                else:
                    steps = [("source", s) for s in at if sent[at, s] > 0]
                for step in steps:
                    if step not in back:
                        back[step] = node
                        queue.append(step)
            passes = {p: given[p] // capacity[p] for kind, p in queue if kind == "pattern" and capacity[p]}
            giver = min((p for p in passes if passes[p] < repeats), key=passes.get, default=None)
            if giver is None:
                break
            amount, arcs, node = min(need, capacity[giver] - given[giver] % capacity[giver]), [], ("pattern", giver)
            while back[node]:
                arcs.append((node, back[node]))
                node = back[node]
            for (kind, a), (_, b) in arcs:
                if kind == "source":
                    amount = min(amount, sent[b, a])
            for (kind, a), (_, b) in arcs:
                if kind == "source":
                    sent[b, a] -= amount
                else:
                    sent[a, b] += amount
            given[giver] += amount
            need -= amount
    return dict(given)


def _boundary(histogram: DataFrame, wanted: DataFrame, step: str) -> DataFrame:
    """Per pattern, the step of the draw at which ``want`` words are reached, and what is wanted of it."""
    so_far = F.sum("words").over(Window.partitionBy("pattern").orderBy(step)) - F.col("words")
    reached = (so_far <= F.col("want")) & (F.col("want") < so_far + F.col("words"))
    return (
        histogram.join(wanted, "pattern")
        .select("pattern", F.col(step).alias(f"last_{step}"), "words", (F.col("want") - so_far).alias("want"), reached.alias("reached"))
        .where("reached").drop("reached")
    )


def mix_sources(
    docs: DataFrame,
    work: Workspace,
    weights: tuple[int, ...] = (1, 2, 3),
    total: float = 1.0,
    repeats: int = 3,
    seed: int = 17,
    sources: Column | None = None,
    row: str | None = None,
) -> DataFrame:
    """How many words of each document the mix takes: one row per row of ``docs``.

    ``docs`` has ``doc_id``, ``text`` and ``source``; ``sources`` may give an array of
    them instead, for documents that belong to several.  Sources, sorted by code point
    with null last, weigh ``weights``, repeating.  They share ``total`` times all
    words, but none more than ``repeats`` times its own.

    Returns ``doc_id``, ``size`` (words), ``source_size`` and ``target`` (both of the
    document's first source) and ``taken``: whole passes over the document, and for
    those where the seeded draw reaches the target, usually one per source, a part.
    ``taken`` never exceeds ``repeats`` times ``size``.  Reruns agree.  A null or empty
    text has size 0 and gives nothing.  Rows with one ``doc_id`` are drawn together.
    ``row`` may name a column to return as well, to tell such rows apart.
    """
    spark = docs.sparkSession
    names = ["doc_id"] if row is None else ["doc_id", row]
    own = F.array("source") if sources is None else F.array_sort(F.array_distinct(sources))
    draw = F.pmod(F.xxhash64("doc_id", F.lit(seed)), F.lit(STEPS * STEPS))
    sized = work.parquet(
        docs.select(*names, own.alias("sources"), word_count("text").alias("size"))
        .withColumns({"pattern": F.to_json("sources"), "step": F.floor(draw / STEPS), "fine": draw % STEPS}),
        "sizes",
    )
    patterns = sized.groupBy("pattern").agg(F.first("sources").alias("sources"), F.sum("size").alias("words")).collect()
    capacity = {tuple(r["sources"] or ()): r["words"] for r in patterns}
    sizes: dict = defaultdict(int)
    for pattern, words in capacity.items():
        for source in pattern:
            sizes[source] += words
    ranked = sorted(sizes, key=lambda s: (s is None, s or ""))
    targets = capped_targets(
        sizes, {s: weights[i % len(weights)] for i, s in enumerate(ranked)}, total * sum(capacity.values()), repeats
    )
    given = route(capacity, {s: targets[s] for s in ranked}, repeats)
    rows = []
    for r in patterns:
        pattern = tuple(r["sources"] or ())
        passes, rest = divmod(given.get(pattern, 0), r["words"]) if r["words"] else (0, 0)
        first = pattern[0] if pattern else None
        rows.append((r["pattern"], passes, rest, sizes.get(first, 0), float(targets.get(first, 0.0))))
    plan = small_table(spark, rows, "pattern string, passes long, want long, source_size long, target double")
    wanted = plan.select("pattern", "want")

    coarse = _boundary(sized.groupBy("pattern", "step").agg(F.sum("size").alias("words")), wanted, "step")
    inside = sized.join(coarse.select("pattern", F.col("last_step").alias("step")), ["pattern", "step"])
    fine = _boundary(
        inside.groupBy("pattern", "fine").agg(F.sum("size").alias("words")), coarse.select("pattern", "want"), "fine"
    )
    ends = plan.join(coarse.select("pattern", "last_step"), "pattern", "left").join(fine.drop("pattern_"), "pattern", "left")
    ends = ends.select(
        "pattern", "passes", "source_size", "target", "last_step", "last_fine", fine["words"].alias("step_words"), fine["want"].alias("step_want")
    )
    part = (
        F.when((F.col("step") < F.col("last_step")) | ((F.col("step") == F.col("last_step")) & (F.col("fine") < F.col("last_fine"))), F.col("size"))
        .when((F.col("step") == F.col("last_step")) & (F.col("fine") == F.col("last_fine")), F.floor(F.col("size") * F.col("step_want") / F.col("step_words")))
        .otherwise(0)
    )
    return sized.join(ends, "pattern").select(
        *names, "size", "source_size", "target", (F.col("passes") * F.col("size") + part).cast("long").alias("taken")
    )
