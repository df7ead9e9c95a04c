"""Removal of long passages that occur more than once, by suffix arrays.

A passage is a string of ``length`` bytes, 200 unless said otherwise.

1. Every passage is named by the smallest hash among its short substrings.  Equal
   passages have equal names, so one whose name occurs once is unique and is set aside.
2. The stretches of text whose passages' names do repeat are dealt into shards of
   bounded size, alike ones side by side.  Each shard is searched by its suffix
   array: neighbours with a common prefix as long as a passage repeat it.
3. Passages that may also lie in other shards are merged: each shard hands on one of
   each, and a binary search in the sorted passages of all shards finds the repeats.
   They travel as the text they lie in, dealt by name, so passages side by side share
   most of their bytes.  Only passages of a name that too many have are dealt one by one.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linkrank.llm.groups import shared_keys, stand_ins
from linkrank.llm.suffixes import common_prefixes, suffix_array
from linkrank.llm.text import lists, prefix_sums, short_batches, slices, span_hashes
from linkrank.workspace import Workspace

#: Bytes of the substrings whose hashes name a passage.
GRAM = 32
#: Bytes of text in one suffix array, and passages in one merge.
SHARD_BYTES = 1 << 20
MERGE_ROWS = 250_000


def _slide(values: np.ndarray, width: int, pick: np.ufunc) -> np.ndarray:
    """The smallest or largest of each ``width`` values in a row, from running picks of blocks."""
    n = len(values) - width + 1
    blocks = -(-len(values) // width)
    padded = np.full(blocks * width, values[-1], values.dtype)
    padded[: len(values)] = values
    grid = padded.reshape(blocks, width)
    after = pick.accumulate(grid[:, ::-1], axis=1)[:, ::-1].ravel()
    upto = pick.accumulate(grid, axis=1).ravel()
    return pick(after[:n], upto[width - 1 : width - 1 + n])


def passage_names(data: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
    """The name of the passage at each start, and the hash of the substring at each position."""
    at = np.arange(len(data) - GRAM + 1)
    grams = span_hashes(prefix_sums(data), at, at + GRAM)
    return _slide(grams, length - GRAM + 1, np.minimum), grams


def _pieces(data: np.ndarray, length: int, size: int = SHARD_BYTES // 4) -> Iterator[tuple[int, np.ndarray]]:
    """Parts of a text, such that each passage lies in one of them."""
    for start in range(0, max(len(data) - length + 1, 0), size):
        yield start, data[start : start + size + length - 1]


def _namer(length: int):
    def name(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, end, data, offsets in slices(batch.column(1)):
                counts, inner_counts, found, inner, digests = [], [], [], [], []
                for start, stop in zip(offsets[:-1], offsets[1:], strict=True):
                    text = data[start:stop]
                    digests.append(np.frombuffer(hashlib.blake2b(text, digest_size=16).digest(), np.int64))
                    names, twice = [np.zeros(0, np.uint64)], [np.zeros(0, np.uint64)]
                    for _, piece in _pieces(text, length):
                        passages, grams = passage_names(piece, length)
                        names.append(passages[np.concatenate(([True], passages[1:] != passages[:-1]))])
                        # Substrings that name a passage: the largest name around them is their own hash.
                        edge = np.zeros(length - GRAM, np.uint64)
                        chosen = _slide(np.concatenate((edge, passages, edge)), length - GRAM + 1, np.maximum) == grams
                        twice.append(grams[chosen])
                    own = np.unique(np.concatenate(names))
                    value, times = np.unique(np.concatenate(twice), return_counts=True)
                    counts.append(len(own))
                    found.append(own)
                    inner.append(value[times > 1])
                    inner_counts.append(len(inner[-1]))
                yield pa.record_batch(
                    [
                        batch.column(0).slice(first, end - first),
                        pa.array(np.array(digests)[:, 0]),
                        pa.array(np.array(digests)[:, 1]),
                        lists(np.array(counts), np.concatenate(found).view(np.int64)),
                        lists(np.array(inner_counts), np.concatenate(inner).view(np.int64)),
                    ],
                    names=["id", "a", "b", "names", "inner"],
                )

    return name


def _runs(flags: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    edges = np.flatnonzero(np.diff(np.concatenate(([0], flags.astype(np.int8), [0]))))
    return edges[::2], edges[1::2]


def _cutter(length: int):
    """Cut texts to the stretches whose passages' names repeat; each carries those names and their counts."""

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(batch.num_rows):
                doc, text, copies, held = (batch.column(i)[row] for i in range(4))
                names = np.array([x["name"] for x in held.as_py()], np.int64)
                rows = np.array([x["docs"] for x in held.as_py()], np.int64)
                order = np.argsort(names)
                names, rows = names[order], rows[order]
                data, out = np.frombuffer(text.as_buffer(), np.uint8), []
                for begin, piece in _pieces(data, length):
                    passages = passage_names(piece, length)[0].view(np.int64)
                    at = np.minimum(np.searchsorted(names, passages), len(names) - 1)
                    hit = names[at] == passages
                    for s, e in zip(*_runs(hit), strict=True):
                        own = np.unique(at[s:e])
                        out.append((doc.as_py(), int(begin + s), piece[s : e + length - 1].tobytes(), copies.as_py(), int(names[own].min()), names[own], rows[own]))
                if out:
                    yield pa.record_batch([pa.array(list(x)) for x in zip(*out, strict=True)], names=["id", "start", "part", "copies", "route", "names", "docs"])

    return cut


PASSAGE = ["id", "start", "weight", "a", "b"]
FOUND = "id long, start long, stop long, name long, weight long, text binary"


def _search(parts: list[dict], length: int) -> pa.RecordBatch:
    """Repeated passages of one shard, and those that may repeat elsewhere."""
    texts = [np.frombuffer(p["part"], np.uint8) for p in parts]
    mark = np.array([0xFF], np.uint8)  # never part of UTF-8, so no passage spans two parts
    data = np.concatenate([x for t in texts for x in (t, mark)])
    sizes = np.array([len(t) + 1 for t in texts])
    begins = np.cumsum(sizes) - sizes
    part = np.repeat(np.arange(len(parts)), sizes)
    is_start = np.arange(len(data)) + length < (begins + sizes)[part]

    order, new = suffix_array(data, length)
    new = common_prefixes(data, order, new, length) < length
    new[:1] = True
    first = np.flatnonzero(new)
    weight = np.where(is_start, np.array([p["copies"] for p in parts])[part], 0)
    together = np.add.reduceat(weight[order], first)
    repeated = np.zeros(len(data), bool)
    repeated[order] = np.repeat(together > 1, np.diff(np.append(first, len(data))))
    repeated &= is_start
    starts, stops = _runs(repeated)
    ids, at = np.array([p["id"] for p in parts]), np.array([p["start"] for p in parts])
    shift = (at - begins)[part]

    # A name all of whose documents are in this shard needs no further search.
    names = np.concatenate([p["names"] for p in parts])
    owner = np.repeat(ids, [len(p["names"]) for p in parts])
    docs = np.concatenate([p["docs"] for p in parts])
    seen = pd.DataFrame({"name": names, "id": owner, "docs": docs}).drop_duplicates(["name", "id"]).groupby("name").agg(here=("id", "size"), docs=("docs", "max"))
    known, away = seen.index.to_numpy(), (seen["here"] < seen["docs"]).to_numpy()
    one = np.minimum.reduceat(order, first)  # the first of each, so that neighbours stay together
    one, many = one[is_start[one]], (together > 1)[is_start[one]]
    passages = np.append(passage_names(data, length)[0].view(np.int64), np.zeros(length - 1, np.int64))
    go_on = away[np.searchsorted(known, passages[one])]
    # What is open: 1 for a passage found once here, 2 for more.
    open_ = np.zeros(len(data), np.int64)
    open_[one[go_on]] = 1 + many[go_on]
    new = np.append(True, (open_[1:] != open_[:-1]) | (passages[1:] != passages[:-1]))
    begin = np.flatnonzero(new)
    end = np.append(begin[1:], len(data))
    begin, end = begin[open_[begin] > 0], end[open_[begin] > 0]
    none = np.zeros(len(starts), np.int64)
    columns = [
        (ids[part[starts]], ids[part[begin]]),
        (starts + shift[starts], begin + shift[begin]),
        (stops + shift[starts], end + shift[begin]),
        (none, passages[begin]),
        (none, open_[begin]),
    ]
    text = [None] * len(starts) + [data[s : e + length - 1].tobytes() for s, e in zip(begin, end, strict=True)]
    arrays = [*(pa.array(np.concatenate(c), pa.int64()) for c in columns), pa.array(text, pa.binary())]
    return pa.record_batch(arrays, names=["id", "start", "stop", "name", "weight", "text"])


def _searcher(length: int):
    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, size = [], 0
        for batch in batches:
            for row in range(batch.num_rows):
                part = {name: batch.column(name)[row] for name in ("id", "start", "part", "copies")}
                part = {name: value.as_py() for name, value in part.items()}
                part |= {name: batch.column(name)[row].values.to_numpy(zero_copy_only=False) for name in ("names", "docs")}
                held.append(part)
                size += len(part["part"])
                if size >= SHARD_BYTES:
                    yield _search(held, length)
                    held, size = [], 0
        if held:
            yield _search(held, length)

    return search


def _passages(runs: pd.DataFrame, length: int) -> pd.DataFrame:
    """Each passage of the texts in ``runs``, told by the hashes of its halves."""
    start, size = runs["start"].to_numpy(), (runs["stop"] - runs["start"]).to_numpy()
    row = np.repeat(np.arange(len(runs)), size)
    step = np.arange(len(row)) - (np.cumsum(size) - size)[row]
    at = (np.cumsum(size + length - 1) - (size + length - 1))[row] + step
    sums, half = prefix_sums(np.frombuffer(b"".join(runs["text"]), np.uint8)), length // 2
    return pd.DataFrame(
        {
            "id": runs["id"].to_numpy()[row], "start": start[row] + step, "weight": runs["weight"].to_numpy()[row],
            "a": span_hashes(sums, at, at + half).view(np.int64), "b": span_hashes(sums, at + half, at + length).view(np.int64),
        }
    )


def _dealt(passages: pd.DataFrame, merges: int) -> pd.DataFrame:
    """Passages packed by the merge that they go to, so that equal ones meet."""
    to = passages["a"].to_numpy().view(np.uint64) % np.uint64(merges)
    return pd.DataFrame([(int(merge), part.to_numpy(np.int64).tobytes()) for merge, part in passages.groupby(to)], columns=["merge", "passages"])


def _merge(passages: pd.DataFrame) -> pd.DataFrame:
    """Passages of single documents that another shard has as well, as runs of starts."""
    passages = passages.sort_values("a", kind="stable")
    a, b, weight = (passages[c].to_numpy() for c in ("a", "b", "weight"))
    low, high = np.searchsorted(a, a, "left"), np.searchsorted(a, a, "right")
    total = np.concatenate(([0], np.cumsum(weight)))
    shared = total[high] - total[low] > 1
    for i in np.flatnonzero(shared & ((b[low] != b) | (b[high - 1] != b) | (high - low > 2))):
        shared[i] = weight[low[i] : high[i]][b[low[i] : high[i]] == b[i]].sum() > 1
    found = passages[shared & (weight == 1)].sort_values(["id", "start"])
    ids, start = found["id"].to_numpy(np.int64), found["start"].to_numpy()
    new = np.ones(len(found), bool)
    new[1:] = (ids[1:] != ids[:-1]) | (start[1:] != start[:-1] + 1)
    first = np.flatnonzero(new)
    last = np.append(first[1:], len(found)) - 1 if len(found) else first
    return pd.DataFrame({"id": ids[first], "start": start[first], "stop": start[last] + 1})


def _join_spans(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Join the spans of each row that meet or overlap, so that few are left."""
    for batch in batches:
        counts, starts, stops = [], [np.zeros(0, np.int64)], [np.zeros(0, np.int64)]
        for spans in batch.column(1):
            start, stop = (spans.values.field(i).to_numpy() for i in (0, 1))
            order = np.argsort(start)
            start, stop = start[order], np.maximum.accumulate(stop[order])
            new = np.append(True, start[1:] > stop[:-1])
            starts.append(start[new])
            stops.append(stop[np.append(new[1:], True)])
            counts.append(len(starts[-1]))
        pairs = pa.StructArray.from_arrays([pa.array(np.concatenate(x)) for x in (starts, stops)], ["start", "stop"])
        ends = pa.array(np.concatenate(([0], np.cumsum(counts))), pa.int32())
        yield pa.record_batch([batch.column(0), pa.ListArray.from_arrays(ends, pairs)], names=["id", "spans"])


def _merged(open_: DataFrame, length: int) -> DataFrame:
    """Where the open passages of all shards repeat each other, in merges of some ``MERGE_ROWS``."""
    sizes = open_.groupBy("name").agg(F.sum(F.col("stop") - F.col("start")).alias("size"))
    # A common line shorter than a passage names many different ones.  Few names can be so large.
    is_large = F.col("size") > MERGE_ROWS // 8
    total, total_large = sizes.agg(F.sum("size"), F.sum(F.when(is_large, F.col("size")))).first()
    merges, merges_large = (max(1, -(-(size or 0) // MERGE_ROWS)) for size in (total, total_large))
    large, spans = F.broadcast(sizes.where(is_large).select("name")), "id long, start long, stop long"

    def merge_texts(runs: pd.DataFrame) -> pd.DataFrame:
        # Equal passages have equal names.
        return _merge(_passages(runs[runs.duplicated("name", keep=False)], length))

    def deal(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for runs in batches:
            yield _dealt(_passages(runs, length), merges_large)

    def merge_dealt(parts: pd.DataFrame) -> pd.DataFrame:
        rows = np.frombuffer(b"".join(parts["passages"]), np.int64).reshape(-1, len(PASSAGE))
        return _merge(pd.DataFrame(rows, columns=PASSAGE))

    by_name = open_.join(large, "name", "left_anti").groupBy(F.pmod(F.xxhash64("name"), F.lit(merges)))
    alone = open_.join(large, "name", "left_semi").mapInPandas(deal, "merge long, passages binary")
    return by_name.applyInPandas(merge_texts, spans).union(alone.groupBy("merge").applyInPandas(merge_dealt, spans))


def repeated_spans(docs: DataFrame, work: Workspace, length: int = 200) -> DataFrame:
    """Where each document repeats a passage of ``length`` bytes found anywhere else, itself included.

    ``docs`` has ``row``, a number of its own for each row, and ``text``, read as UTF-8 bytes.
    Returns ``row`` and ``spans``, an array of ``(start, stop)`` in bytes, in
    order and apart from each other, for the documents that have any.  Null texts and
    texts shorter than a passage have none.  Tables are removed as soon as the next is
    written, so few lie on disk at a time.
    """
    with short_batches(work.spark):
        return _repeated_spans(docs, work, length)


def _repeated_spans(docs: DataFrame, work: Workspace, length: int) -> DataFrame:
    texts = docs.where("octet_length(text) >= %d" % length).select(
        F.col("row").alias("id"), F.col("text").cast("string").alias("text")
    )
    named = work.parquet(texts.mapInArrow(_namer(length), "id long, a long, b long, names array<long>, inner array<long>"), "names")
    behind = stand_ins(named, work, "behind")
    copies = behind.groupBy("first").agg((F.count("*") + 1).alias("copies")).withColumnRenamed("first", "id")

    # Names that lie in several different texts, twice in one, or in a text with copies.
    met = shared_keys(named.select(F.explode("names").alias("key"), "id"))
    inner = named.select(F.explode("inner").alias("key"), "id").withColumn("always", F.lit(1 << 40))
    own = named.join(copies, "id").select(F.explode("names").alias("key"), "id")
    every = met.union(own).withColumn("always", F.lit(0).cast("long")).union(inner).join(behind, "id", "left_anti")
    every = work.parquet(every.groupBy("key", "id").agg(F.max("always").alias("always")), "met")
    counts = every.groupBy("key").agg((F.count("*") + F.max("always")).alias("docs"))
    wanted = (
        every.join(counts, "key").join(copies, "id", "left")
        .where("docs > 1 OR copies > 1")
        .groupBy("id").agg(F.collect_list(F.struct(F.col("key").alias("name"), "docs")).alias("names"), F.coalesce(F.max("copies"), F.lit(1)).alias("copies"))
    )
    parts = work.parquet(
        texts.join(wanted, "id").select("id", "text", "copies", "names").mapInArrow(
            _cutter(length), "id long, start long, part binary, copies long, route long, names array<long>, docs array<long>"
        ),
        "parts",
    )
    work.remove("names")
    work.remove("met")
    partitions = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    found = work.parquet(
        parts.repartitionByRange(partitions, "route", "id", "start").sortWithinPartitions("route", "id", "start").mapInArrow(_searcher(length), FOUND),
        "found",
    )
    work.remove("parts")
    merged = _merged(found.where("weight > 0"), length)
    spans = found.where("weight = 0").select("id", "start", "stop").union(merged)
    spans = spans.groupBy("id").agg(F.collect_list(F.struct("start", (F.col("stop") + length - 1).alias("stop"))).alias("spans"))
    spans = work.parquet(spans.mapInArrow(_join_spans, "id long, spans array<struct<start: long, stop: long>>"), "spans")
    work.remove("found")
    copied = behind.join(spans.withColumnRenamed("id", "first"), "first").select("id", "spans")
    return spans.union(copied).withColumnRenamed("id", "row")


def _remover(whole_characters: bool):
    def remove(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            kept, removed, runs = [], [], []
            for row in range(batch.num_rows):
                text = batch.column("text")[row]
                data = np.frombuffer(text.as_buffer(), np.uint8) if text.is_valid and len(text.as_buffer()) else np.zeros(0, np.uint8)
                spans = batch.column("spans")[row]
                if spans.is_valid:
                    start, stop = (spans.values.field(i).to_numpy() for i in (0, 1))
                    depth = np.zeros(len(data) + 1, np.int64)
                    np.add.at(depth, start, 1)
                    np.add.at(depth, stop, -1)
                    gone = np.cumsum(depth)[:-1] > 0
                    if whole_characters:
                        # A character goes only if all its bytes do.
                        lead = np.flatnonzero((data & 0xC0) != 0x80)
                        gone = np.repeat(np.logical_and.reduceat(gone, lead), np.diff(np.append(lead, len(data))))
                    runs.append(len(_runs(gone)[0]))
                    removed.append(int(gone.sum()))
                    data = data[~gone]
                else:
                    runs.append(0)
                    removed.append(0)
                kept.append(data.tobytes())
            added = [pa.array(kept, pa.binary()), pa.array(removed, pa.int64()), pa.array(runs, pa.int64())]
            yield pa.record_batch([batch.column("doc_id"), *added], names=["doc_id", "kept", "n_removed", "n_spans"])

    return remove


def without_repeats(docs: DataFrame, work: Workspace, length: int = 200, whole_characters: bool = False) -> DataFrame:
    """What is left of each document without its repeated passages, one row per row.

    Returns ``doc_id``, ``kept`` (the remaining bytes), ``n_removed`` (bytes) and
    ``n_spans`` (removed runs).  With ``whole_characters``, no character is cut in two,
    so ``kept`` is valid UTF-8.  See ``repeated_spans`` for what counts as a repeat.
    Rows are told apart by their place, so a ``doc_id`` may be null or repeat.
    """
    rows = docs.select(F.monotonically_increasing_id().alias("row"), "doc_id", F.col("text").cast("string").alias("text"))
    rows = work.parquet(rows, "rows")
    spans = repeated_spans(rows, work, length)
    return (
        rows.join(spans, "row", "left").drop("row")
        .mapInArrow(_remover(whole_characters), "doc_id long, kept binary, n_removed long, n_spans long")
    )
