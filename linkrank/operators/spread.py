"""Weights that travel along links, one block of pages at a time.

A block is the pages of one graph whose ids were given out in one partition, so their ids
follow each other without gaps.  Blocks are few and large: a page takes in one sum from
each block that leads to it, however many links those sums stand for.  All weights of a block are one packed column of doubles.
The links that leave a block are packed once, in order of their targets.  A step then
moves two things only: each block's weights, and for every block they lead to, one sum
for each page that is met.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linkrank.functions.local import small_table
from linkrank.workspace import Workspace

DAMPING = 0.85
PACKED = "block bigint, source binary, w binary, start binary, target binary, reached binary, cut binary"
SENT = "run bigint, block bigint, sender bigint, place binary, m binary, open binary"
#: A graph has blocks of at most about this many pages, whose weights take 16 MB, and no fewer blocks than can share the work.
BLOCK_PAGES, LEAST_BLOCKS = 1 << 21, 4
#: Weights of a block after a step (``r``), before it (``prev``) and what it added (``d``), and statistics of them.
STATE_SCHEMA = (
    "run bigint, block bigint, r binary, prev binary, d binary, "
    "max double, l1 double, sum double, pages bigint, moved bigint, first double, live bigint"
)


@dataclass(frozen=True)
class Rule:
    """A step of one run: ``base + (spreads: r) + damping * what arrives``.

    A run that ``spreads`` passes on only what the last step added, where that is above
    ``least``.  ``moved`` counts the pages that change by ``tolerance`` or more.
    After that, each page goes on by ``leap`` times its change.
    """

    base: float
    spreads: bool = False
    least: float = 0.0
    tolerance: float = float("inf")
    leap: float = 0.0


def _values(cell: pa.Scalar, kind: type | str = np.float64) -> np.ndarray:
    return np.frombuffer(cell.as_buffer(), kind) if cell.is_valid and len(cell.as_buffer()) else np.zeros(0, kind)


def _pack(links: pa.Table) -> pa.Table:
    """Links of one block as packed columns, in order of their targets."""
    source, w, to, target = (links[c].to_numpy() for c in ("source", "w", "to", "target"))
    order = np.lexsort((source, target, to))
    source, w, to, target = source[order], w[order], to[order], target[order]
    start = np.flatnonzero(np.append(True, (to[1:] != to[:-1]) | (target[1:] != target[:-1])))
    to, target = to[start], target[start]
    cut = np.flatnonzero(np.append(True, to[1:] != to[:-1]))
    columns = {"source": source.astype(np.int32), "w": w, "start": start, "target": target.astype(np.int32), "reached": to[cut], "cut": cut}
    return pa.table({"block": links["block"][:1], **{name: pa.array([x.tobytes()], pa.binary()) for name, x in columns.items()}})


def _outline(pages: pa.Table) -> pa.Table:
    """One row for a block itself: which of its pages have links."""
    has_links = np.zeros(pages.num_rows, bool)
    has_links[pages["source"].to_numpy()] = pages["links"].to_numpy() > 0
    none = pa.nulls(1, pa.binary())
    return pa.table({"block": pages["block"][:1], "source": pa.array([has_links.tobytes()], pa.binary()), **dict.fromkeys(("w", "start", "target", "reached", "cut"), none)})


def dealt_to_blocks(pages: DataFrame, sizes: DataFrame) -> DataFrame:
    """``pages`` with one partition for each block; both frames have ``graph`` and ``page``, and ``sizes`` may repeat pages.

    Equal graphs get equal blocks, and their sums are added in the same order, so their weights are equal to the last bit.
    """
    counts = sizes.groupBy("graph").agg(F.approx_count_distinct("page").alias("pages")).orderBy("graph").collect()
    rows, total = [], 0
    for graph, n in counts:
        parts = max(LEAST_BLOCKS, -(-n // BLOCK_PAGES))
        rows.append((graph, total, parts))
        total += parts
    known = F.broadcast(small_table(pages.sparkSession, rows, "graph int, before int, parts int"))
    dealt = pages.join(known, "graph").withColumn("dealt", (F.col("before") + F.pmod(F.xxhash64("page"), "parts")).cast("int"))
    return dealt.repartitionById(max(1, total), "dealt").sortWithinPartitions("page").select(pages.columns)


def blocks_of(vertices: DataFrame) -> list[tuple[int, int, int, int, int]]:
    """``(graph, part, first id, pages, links)`` of each block; ``vertices`` has ``graph``, ``id`` and ``npairs``."""
    part = F.shiftright("id", 33).alias("part")
    found = vertices.groupBy("graph", part).agg(F.min("id"), F.count(F.lit(1)), F.sum("npairs"))
    return [tuple(row) for row in found.collect()]


def packed_links(vertices: DataFrame, edges: DataFrame, blocks: list[tuple], work: Workspace, links_per_row: int) -> DataFrame:
    """The ``edges`` (``graph, src_id, dst_id, w``) packed by block, in place for ``advance``."""
    rows = [(g, part, first, max(1, -(-links // links_per_row))) for g, part, first, _, links in blocks]
    known = small_table(work.spark, rows, "graph int, part bigint, first bigint, rows bigint")
    of = lambda end: F.broadcast(known.select("graph", F.col("part").alias(f"{end}_part"), F.col("first").alias(f"{end}_first"), F.col("rows").alias(f"{end}_rows")))
    placed = (
        edges.withColumns({"src_part": F.shiftright("src_id", 33), "dst_part": F.shiftright("dst_id", 33)})
        .join(of("src"), ["graph", "src_part"]).join(of("dst"), ["graph", "dst_part"])
        .select(
            F.col("src_first").alias("block"), (F.col("src_id") - F.col("src_first")).alias("source"), "w",
            F.col("dst_first").alias("to"), (F.col("dst_id") - F.col("dst_first")).alias("target"),
            F.pmod(F.xxhash64("dst_id"), F.col("src_rows")).alias("row"),
        )
    )
    pages = vertices.select("graph", "id", F.col("npairs").alias("links"), F.shiftright("id", 33).alias("src_part")).join(of("src"), ["graph", "src_part"])
    pages = pages.select(F.col("src_first").alias("block"), (F.col("id") - F.col("src_first")).alias("source"), "links")
    packed = placed.groupBy("block", "row").applyInArrow(_pack, PACKED).union(pages.groupBy("block").applyInArrow(_outline, PACKED))
    # Twice as many buckets as blocks, so that few tasks get several.
    return work.bucketed_table(packed, "edges", max(1, 2 * len(blocks)), ["block"])


def _sender(rules: dict[int, Rule]):
    def send(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(batch.num_rows):
                row = {name: batch.column(name)[i] for name in batch.schema.names}
                run = row["run"].as_py()
                if not row["target"].is_valid:
                    # The block's own weights, for the sum at the end of the step.
                    out = [[row["block"].as_py()], [None], [row["r"].as_py()], [row["source"].as_py()]]
                else:
                    x = _values(row["d" if rules[run].spreads else "r"])
                    if rules[run].spreads:
                        x = np.where(x > rules[run].least, x, 0.0)
                    sums = np.add.reduceat(x[_values(row["source"], np.int32)] * _values(row["w"]), _values(row["start"], np.int64))
                    target, cut = _values(row["target"], np.int32), _values(row["cut"], np.int64)
                    out = [[], [], [], []]
                    for block, s, e in zip(_values(row["reached"], np.int64).tolist(), cut, np.append(cut[1:], len(target)), strict=True):
                        met = np.flatnonzero(sums[s:e])
                        if len(met):
                            # Places are told by their distance to the last, in as few bytes as that takes.
                            gaps = np.diff(target[s:e][met], prepend=0)
                            for column, value in zip(out, (block, gaps.astype(np.min_scalar_type(gaps.max())).tobytes(), sums[s:e][met].tobytes(), None), strict=True):
                                column.append(value)
                kinds, sender = (pa.int64(), pa.binary(), pa.binary(), pa.binary()), [row["block"].as_py()] * len(out[0])
                block, *packed = [pa.array(column, kind) for column, kind in zip(out, kinds, strict=True)]
                yield pa.record_batch([pa.array([run] * len(out[0]), pa.int64()), block, pa.array(sender, pa.int64()), *packed], names=["run", "block", "sender", "place", "m", "open"])

    return send


def _updater(rules: dict[int, Rule]):
    def update(key: tuple[pa.Scalar, ...], sent: pa.Table) -> pa.Table:
        rule, own, arrived = rules[key[0].as_py()], None, []
        for sender, place, m, open_ in zip(sent["sender"], sent["place"], sent["m"], sent["open"], strict=True):
            if place.is_valid:
                arrived.append((sender.as_py(), place, _values(m)))
            else:
                own, has_links = _values(m), _values(open_, bool)
        total = np.zeros(len(own))
        for _, place, m in sorted(arrived, key=lambda sums: sums[0]):
            total[np.cumsum(_values(place, f"u{len(place.as_buffer()) // len(m)}"), dtype=np.int64)] += m
        d = DAMPING * total
        r = rule.base + own + d if rule.spreads else rule.base + d
        change = d if rule.spreads else np.abs(r - own)
        row = {
            "r": (r + rule.leap * (r - own) if rule.leap else r).tobytes(), "prev": own.tobytes(), "d": d.tobytes() if rule.spreads else None,
            "max": change.max(), "l1": change.sum(), "sum": r.sum(), "pages": len(r), "moved": int((change >= rule.tolerance).sum()),
            "first": change[0], "live": int((has_links & (d > rule.least)).sum()) if rule.spreads else 0,
        }
        kinds = {"r": pa.binary(), "prev": pa.binary(), "d": pa.binary(), "pages": pa.int64(), "moved": pa.int64(), "live": pa.int64()}
        return pa.table({"run": [key[0].as_py()], "block": [key[1].as_py()], **{k: pa.array([v], kinds.get(k, pa.float64())) for k, v in row.items()}})

    return update


def advance(state: DataFrame, links: DataFrame, rules: dict[int, Rule]) -> DataFrame:
    """One step of the runs in ``rules``, as a lazy plan that reads ``state`` once."""
    rows = state.where(F.col("run").isin(list(rules))).select("run", "block", "r", "d")
    met = rows.hint("shuffle_hash").join(links, "block")
    return met.mapInArrow(_sender(rules), SENT).groupBy("run", "block").applyInArrow(_updater(rules), STATE_SCHEMA)


def first_state(work: Workspace, rows: list[tuple[int, int, int, float, float]], seeds: DataFrame | None = None) -> DataFrame:
    """The first state of ``(run, block, pages, r, d)``: the same weights for all pages of a block.

    With ``seeds`` (``run, block, places``), only the pages at those places have any.
    """

    seeds_only = seeds is not None

    def fill(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for run, block, pages, r, d, places in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                has = np.ones(pages)
                if seeds_only:
                    has[:] = 0
                    has[np.array(places or [], np.int64)] = 1
                packed = [pa.array([x], pa.binary()) for x in ((has * r).tobytes(), None, (has * d).tobytes())]
                yield pa.record_batch([pa.array([run]), pa.array([block]), *packed], names=["run", "block", "r", "prev", "d"])

    wide = small_table(work.spark, rows, "run bigint, block bigint, pages bigint, r double, d double")
    wide = wide.join(seeds, ["run", "block"], "left") if seeds_only else wide.withColumn("places", F.lit(None).cast("array<bigint>"))
    filled = wide.mapInArrow(fill, "run bigint, block bigint, r binary, prev binary, d binary")
    rest = [F.lit(None).cast(kind).alias(name) for name, kind in (c.split() for c in STATE_SCHEMA.split(", ")[5:])]
    return filled.select("*", *rest)


def page_weights(state: DataFrame) -> DataFrame:
    """``run, id, r, prev``: one row per page again."""

    def unpack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for run, block, r, prev in zip(*batch.columns, strict=True):
                r, before = _values(r), _values(prev)
                ids = block.as_py() + np.arange(len(r))
                for s in range(0, len(r), 1 << 16):
                    e = min(s + (1 << 16), len(r))
                    old = pa.array(before[s:e]) if prev.is_valid else pa.nulls(e - s, pa.float64())
                    yield pa.record_batch([pa.array(np.full(e - s, run.as_py())), pa.array(ids[s:e]), pa.array(r[s:e]), old], names=["run", "id", "r", "prev"])

    return state.select("run", "block", "r", "prev").mapInArrow(unpack, "run bigint, id bigint, r double, prev double")
