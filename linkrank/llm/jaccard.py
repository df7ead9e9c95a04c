"""Exact Jaccard similarity join of documents by their word shingles, through parity sketches.

Every shingle is XORed into one block of its document's sketch.  A shingle that only
one of two documents has changes one block, so the number of unequal blocks never
exceeds the size of the symmetric difference.  Documents as similar as asked differ
in at most ``d`` shingles, for a ``d`` that follows from their size; with more than
``d`` blocks that hold a shingle, at least one such block is equal.  Documents are
therefore joined on their blocks, within bands of similar size, and what meets there
is verified on the whole shingle sets.

A pair first has to pass the bits of both: every shingle flips one bit, so more unequal
bits than linked documents have differing shingles rule a link out.

Blocks that many documents share are tested against a centre first.  What stays open
gets the finest sketch there is, a block for each shingle, and joins on its rarest
ones.  Where the first shingle that two documents share comes late in both, counted
from the rarest, too few are left for a link.  A distant relative of a large group
has many shingles of its own, which come first, and so never meets the group.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from linkrank.llm.groups import components, shared_keys, stand_ins
from linkrank.llm.text import lists, mix, prefix_sums, short_batches, slices, span_hashes, word_spans
from linkrank.workspace import Workspace

#: A band holds sizes from one bound to at least this many times it.
BAND = 1.4


def shingle_sets(data: np.ndarray, offsets: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Row and hash of each distinct shingle of a slice of texts, sorted by row and hash.

    A text with fewer words than ``width`` has one shingle, the whole sequence; a text
    without words has none.  A-Z count as a-z.
    """
    starts, ends, row = word_spans(data, offsets)
    words = span_hashes(prefix_sums(data, fold_case=True), starts, ends)
    counts = np.bincount(row, minlength=len(offsets) - 1)
    size = np.minimum(counts, width)[row] if len(row) else row
    first = np.concatenate(([0], np.cumsum(counts)))[:-1][row]
    at = np.arange(len(row)) - first + size <= counts[row]
    at &= (size == width) | (np.arange(len(row)) == first)
    begin = np.flatnonzero(at)
    hashes = size[begin].astype(np.uint64)
    for k in range(width):
        more = size[begin] > k
        hashes[more] = mix(hashes[more] * np.uint64(0xD1342543DE82EF95) + words[begin[more] + k])
    order = np.lexsort((hashes, row[begin]))
    rows, hashes = row[begin][order], hashes[order]
    new = np.ones(len(rows), bool)
    new[1:] = (rows[1:] != rows[:-1]) | (hashes[1:] != hashes[:-1])
    return rows[new], hashes[new]


def _band(percent: int) -> float:
    """How many times its beginning a band ends; linked documents are never more than one band apart."""
    return max(BAND, 100.1 / percent)


def _differ(band: int, percent: int) -> int:
    """Most shingles in which two linked documents can differ, neither larger than the band's end."""
    return int(2 * (_band(percent) ** (band + 1) + 1) * (100 - percent) / (100 + percent))


def sketch_keys(rows: np.ndarray, hashes: np.ndarray, sizes: np.ndarray, percent: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Row and join key of every block that holds a shingle, for each band the document can link in.

    The third array says for each document how many of these keys any document that it
    links with has as well, at the least.

    A document links within its own band and, near the band's end, with the next.
    A document with too few blocks in use for the pigeonhole argument also gets the
    keys of its empty blocks; they can only meet those of another such document.
    """
    found, need = [], np.full(len(sizes), np.iinfo(np.int64).max)
    own = np.floor(np.log(np.maximum(sizes, 1)) / math.log(_band(percent)) + 1e-9).astype(np.int64)
    for up in (0, 1):
        band = own + up
        reaches = (sizes > 0) & ((up == 0) | (sizes * 100 + 100 >= percent * _band(percent) ** band.astype(float)))
        for b in np.unique(band[reaches]):
            differ = _differ(int(b), percent)
            blocks = 1 if differ == 0 else math.ceil(1.15 * (differ + 1)) + 4
            member = reaches & (band == b)
            pick = member[rows]
            r, h = rows[pick], hashes[pick]
            block = (mix(h ^ np.uint64(0xA5A5A5A5)) >> np.uint64(32)) % np.uint64(blocks)
            place = r.astype(np.int64) * blocks + block.astype(np.int64)
            order = np.argsort(place, kind="stable")
            place, h = place[order], h[order]
            start = np.flatnonzero(np.concatenate(([True], place[1:] != place[:-1])))
            parity, place = np.bitwise_xor.reduceat(h, start), place[start]
            in_use = np.bincount(place // blocks, minlength=len(sizes))
            need[member] = np.minimum(need[member], np.maximum(in_use[member] - differ, 1))
            few = np.flatnonzero(member & (in_use <= differ))
            if len(few):
                every = (few[:, None] * blocks + np.arange(blocks)).ravel()
                empty = np.setdiff1d(every, place, assume_unique=True)
                place, parity = np.concatenate((place, empty)), np.concatenate((parity, np.zeros(len(empty), np.uint64)))
            found.append((place // blocks, mix(parity + mix((place % blocks + (int(b) << 32)).astype(np.uint64)))))
    if not found:
        return np.zeros(0, np.int64), np.zeros(0, np.uint64), need
    return *(np.concatenate(x) for x in zip(*found, strict=True)), need


def parity_bits(rows: np.ndarray, hashes: np.ndarray, sizes: np.ndarray) -> pa.Array:
    """For each row a power of two of bits, at least two for each of its shingles, which each flip one."""
    widths = 8 << np.ceil(np.log2(np.maximum(sizes, 4) / 4)).astype(np.int64)
    ends = np.concatenate(([0], np.cumsum(widths)))
    flipped = ends[rows] + (mix(hashes ^ np.uint64(0x5A5A5A5A)) & (widths[rows] - 1).astype(np.uint64)).astype(np.int64)
    bits = np.packbits(np.bincount(flipped, minlength=ends[-1]).astype(np.uint8) & 1, bitorder="little")
    return pa.Array.from_buffers(pa.binary(), len(sizes), [None, pa.py_buffer((ends // 8).astype(np.int32)), pa.py_buffer(bits)])


def unequal_bits(a: bytes, b: bytes) -> int:
    """Unequal bits of two documents, the longer folded to the length of the shorter; never more than their differing shingles."""
    a, b = sorted((a, b), key=len)
    length, x = len(b), int.from_bytes(b, "little")
    while length > len(a):
        length //= 2
        x = (x >> 8 * length) ^ (x & ((1 << 8 * length) - 1))
    return (x ^ int.from_bytes(a, "little")).bit_count()


def _close_enough(percent: int):
    def close(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            both = zip(batch.column("bits_a").to_pylist(), batch.column("bits_b").to_pylist(), strict=True)
            unequal = np.array([unequal_bits(a, b) for a, b in both], np.int64)
            total = batch.column("n_a").to_numpy() + batch.column("n_b").to_numpy()
            yield batch.select(["a", "b"]).filter(pa.array(unequal * (100 + percent) <= total * (100 - percent)))

    return close


def _sketches(width: int, percent: int):
    def sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, end, data, offsets in slices(batch.column(1)):
                rows, hashes = shingle_sets(data, offsets, width)
                sizes = np.bincount(rows, minlength=end - first)
                whole = np.zeros((2, end - first), np.uint64)
                if len(rows):
                    start = np.flatnonzero(np.concatenate(([True], rows[1:] != rows[:-1])))
                    whole[0, rows[start]] = np.bitwise_xor.reduceat(hashes, start)
                    whole[1, rows[start]] = np.add.reduceat(mix(hashes), start)
                at, keys, need = sketch_keys(rows, hashes, sizes, percent)
                order = np.argsort(at, kind="stable")
                yield pa.record_batch(
                    [
                        batch.column(0).slice(first, end - first),
                        pa.array(sizes, pa.int64()),
                        pa.array(whole[0].view(np.int64)),
                        pa.array(whole[1].view(np.int64)),
                        lists(np.bincount(at, minlength=end - first), keys[order].view(np.int64)),
                        parity_bits(rows, hashes, sizes),
                        pa.array(need),
                    ],
                    names=["doc_id", "n_shingles", "set_a", "set_b", "keys", "bits", "need"],
                )

    return sketch


def _shingles(width: int):
    def shingles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, end, data, offsets in slices(batch.column(1)):
                rows, hashes = shingle_sets(data, offsets, width)
                whole = np.zeros(end - first, np.uint64)
                np.bitwise_xor.at(whole, rows, hashes)
                sizes = np.bincount(rows, minlength=end - first)
                columns = [whole[rows].view(np.int64), sizes[rows], hashes.view(np.int64)]
                yield pa.record_batch(
                    [batch.column(0).slice(first, end - first).take(pa.array(rows)), *map(pa.array, columns)], names=["id", "whole", "size", "key"]
                )

    return shingles


def _rare_shingles(ids: DataFrame, texts: DataFrame, work: Workspace, width: int, percent: int) -> DataFrame:
    """``(key, id, size, reach, lone)``: the rarest shingles of each id that others have as well.

    ``size`` is the document's and ``reach`` the largest size of a document that it can
    link with if this is the first shingle they share, from the rarest on.  ``lone``
    counts the shingles that no other document has: the fewer, the more typical it is.
    """
    every = work.parquet(
        texts.toDF("id", "text").join(ids, "id").mapInArrow(_shingles(width), "id long, whole long, size long, key long"), "shingles"
    )
    times = every.groupBy("key").agg(F.count("*").alias("times"))
    # Equal rows of a document share a rank, so repeats do not use up what it can reach.
    own = Window.partitionBy("id", "whole")
    ranked = every.join(times, "key").select(
        "key", "id", "size", "times", F.dense_rank().over(own.orderBy("times", "key")).alias("rank"), F.count_if(F.col("times") == 1).over(own).alias("lone")
    )
    # Sets of s and t shingles link from (s + t) * percent / (100 + percent) common ones on.
    reach = F.expr(f"(size - rank + 1) * {100 + percent} div {percent} - size")
    taken = ranked.withColumn("reach", reach).where(f"times > 1 AND 100 * reach >= {percent} * size").groupBy("key", "id").agg(
        F.min("size").alias("size"), F.max("reach").alias("reach"), F.min("lone").alias("lone")
    )
    taken = work.parquet(taken, "rare")
    work.remove("shingles")
    # Who reaches nobody's size through a shingle does not meet the others there.
    least = taken.groupBy("key").agg(F.min("size").alias("least"), F.count("*").alias("n")).where("n > 1").select("key", "least")
    return taken.join(least, "key").where("reach >= least").drop("least")


def _unsettled(rows: DataFrame, known: DataFrame | None, order: Column) -> DataFrame:
    """Rows ``(key, id, ...)`` of keys whose ids are not all in one component, with ``component`` and the key's ``centre``."""
    if known is None:
        at = rows.withColumn("component", F.col("id"))
    else:
        at = rows.join(known.withColumnRenamed("component", "known"), "id", "left").select(*rows.columns, F.coalesce("known", "id").alias("component"))
    keys = at.groupBy("key").agg(F.min_by("id", order).alias("centre"), F.min("component").alias("low"), F.max("component").alias("high"))
    return at.join(keys.where("low <> high").select("key", "centre"), "key")


def _centre_pairs(rest: DataFrame) -> DataFrame:
    """``(a, b)``: each key's centre and every document there of another component."""
    own = rest.where("id = centre").select("key", F.col("component").alias("own")).distinct()
    return rest.join(own, "key").where("component <> own").select(F.col("centre").alias("a"), F.col("id").alias("b"))


def _open_pairs(rest: DataFrame) -> DataFrame:
    """``(a, b)`` of different components that share one of their rarest shingles within reach.

    Within a shingle, the largest component is not paired with itself, so a large group
    costs one row for each of its members and each outsider that is still open.
    """
    largest = (
        rest.groupBy("key", "component").agg(F.count("*").alias("n"))
        .groupBy("key").agg(F.max_by("component", F.struct("n", "component")).alias("largest"))
    )
    outside = rest.join(largest, "key").where("component <> largest").select(
        "key", "largest", *[F.col(c).alias(f"{c}_a") for c in ("id", "component", "size", "reach")]
    )
    other = rest.select("key", *[F.col(c).alias(f"{c}_b") for c in ("id", "component", "size", "reach")])
    apart = F.expr("component_a <> component_b AND (component_b = largest OR id_a < id_b)")
    met = outside.join(other, "key").where(apart).where("size_a <= reach_b AND size_b <= reach_a")
    return met.select(F.col("id_a").alias("a"), F.col("id_b").alias("b"))


def _verifier(width: int, percent: int):
    def verify(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, 64):
                pairs = batch.slice(at, 64)
                n = pairs.num_rows
                sets: list[np.ndarray] = []
                for side in ("text_a", "text_b"):
                    for first, end, data, offsets in slices(pairs.column(side)):
                        rows, hashes = shingle_sets(data, offsets, width)
                        sets += np.split(hashes, np.searchsorted(rows, np.arange(1, end - first)))
                common = np.array([len(np.intersect1d(sets[i], sets[n + i], assume_unique=True)) for i in range(n)])
                union = np.array([len(sets[i]) + len(sets[n + i]) for i in range(n)]) - common
                yield pairs.select(["a", "b"]).filter(pa.array((common > 0) & (100 * common >= percent * union)))

    return verify


def similar_documents(docs: DataFrame, work: Workspace, width: int = 5, percent: int = 80) -> DataFrame:
    """Group documents that share ``percent`` of their distinct ``width``-word shingles.

    Two documents link when 100 times the common shingles is at least ``percent`` times
    the union.  Returns one row per row of ``docs``: ``doc_id``, ``n_shingles`` and
    ``component_id``, the smallest ``doc_id`` reachable by links, itself included.
    Null texts and texts without words link with nothing.  Rows without a ``doc_id``
    are left out.  A ``doc_id`` that occurs with several texts links through each.
    """
    with short_batches(work.spark):
        return _similar_documents(docs, work, width, percent)


def _similar_documents(docs: DataFrame, work: Workspace, width: int, percent: int) -> DataFrame:
    texts = docs.where("doc_id IS NOT NULL").select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    sketches = work.parquet(
        texts.mapInArrow(_sketches(width, percent), "doc_id long, n_shingles long, set_a long, set_b long, keys array<long>, bits binary, need long"), "sketches"
    )
    # Documents with one and the same set stand behind the first of them.
    sets = sketches.where("n_shingles > 0").select(F.col("doc_id").alias("id"), F.col("set_a").alias("a"), F.col("set_b").alias("b"))
    behind = stand_ins(sets, work, "behind")
    met = shared_keys(sketches.select(F.explode("keys").alias("key"), F.col("doc_id").alias("id")))
    # An id with several texts still links through the others, so it keeps its own place.
    several = sketches.groupBy(F.col("doc_id").alias("id")).agg(F.count("*").alias("texts")).where("texts > 1")
    replaced = behind.join(several, "id", "left_anti")
    active = work.parquet(met.join(replaced, "id", "left_anti"), "met")
    sizes = work.parquet(sketches.select("doc_id", "n_shingles", "bits"), "sizes")
    needs = work.parquet(sketches.groupBy(F.col("doc_id").alias("id")).agg(F.min("need").alias("need")), "needs")
    work.remove("sketches")

    def hopeful(rows: DataFrame) -> DataFrame:
        """Ids that have as many of the keys in ``rows`` as a link takes; a shared passage alone gives fewer."""
        return rows.groupBy("id").agg(F.count("*").alias("keys")).join(needs, "id").where("keys >= need").select("id")

    def linked(pairs: DataFrame, name: str) -> DataFrame:
        """The pairs whose whole shingle sets are as similar as asked."""
        pairs = pairs.select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct()
        pairs = pairs.join(sizes.toDF("a", "n_a", "bits_a"), "a").join(sizes.toDF("b", "n_b", "bits_b"), "b")
        close = work.parquet(pairs.mapInArrow(_close_enough(percent), "a long, b long").distinct(), f"{name}-close")
        # Only the texts that these pairs need move on.
        ends = work.parquet(close.select(F.explode(F.array("a", "b")).alias("id")).distinct(), f"{name}-ends")
        held = work.parquet(texts.toDF("id", "text").join(ends, "id"), f"{name}-texts")
        both = close.join(held.toDF("a", "text_a"), "a").join(held.toDF("b", "text_b"), "b").select("a", "b", "text_a", "text_b")
        found = work.parquet(both.mapInArrow(_verifier(width, percent), "a long, b long"), name)
        work.remove(f"{name}-texts")
        return found

    links = behind.select(F.col("id").alias("a"), F.col("first").alias("b"))
    any_one, typical = F.xxhash64("id"), F.struct("lone", "id")
    met = work.parquet(_unsettled(active.join(hopeful(active), "id", "left_semi").select("key", "id"), None, any_one), "blocks")
    links = links.union(linked(_centre_pairs(met), "links-blocks"))
    work.remove("met")
    known = components(links, work, "components-blocks")
    open_ids = work.parquet(hopeful(_unsettled(met.select("key", "id"), known, any_one)), "open")
    work.remove("blocks")
    if not open_ids.isEmpty():
        rare = work.parquet(_rare_shingles(open_ids, texts, work, width, percent), "reaching")
        links = links.union(linked(_centre_pairs(_unsettled(rare, known, typical)), "links-centres"))
        known = components(links, work, "components-centres")
        rest = work.parquet(_unsettled(rare, known, typical), "rest")
        links = links.union(linked(_open_pairs(rest), "links-rest"))
        known = components(links, work, "components")
    return sizes.join(known.withColumnRenamed("id", "doc_id"), "doc_id", "left").select(
        "doc_id", "n_shingles", F.coalesce("component", "doc_id").alias("component_id")
    )
