"""Scoring texts by how probable a language model finds them.

Two scores per document: a word frequency model over the counts of all training
documents, as a base line, and a self-attention model over subword ids.  Word counts
never travel whole: documents are read in blocks, and each block gets the counts of
just the words it holds.

The attention model learns from every training document as well.  In each of
``ROUNDS`` rounds, learners on the executors start from the same weights, go through
their share of the round's documents, and the mean of their weights starts the next.
"""

from __future__ import annotations

import base64
import os
import re
from collections.abc import Callable, Iterator
from copy import copy
from functools import lru_cache
from itertools import groupby

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from linkrank.llm.attention import BATCH, SIDES, STRIDE, AttentionModel, neighbour_columns, neighbour_places
from linkrank.llm.text import lists, prefix_sums, slices, span_hashes, word_spans
from linkrank.workspace import Workspace

BLOCK_ROWS = 1024
#: Rounds in which the attention model goes once through the training documents.
ROUNDS = 6
#: Steps that a learner should have in a round, and that a small corpus repeats its documents for, in all.
LEARNER_STEPS, LEAST_STEPS = 150, 400
#: Ids whose places are counted at a time: counting takes some 100 bytes for each.
COUNTED_IDS = 1 << 20
#: Weights are summed as integers of this fraction, so the order of the sum does not matter.
UNIT = 1 << 20
RANKS = "byte_bpe_50k.tiktoken"
END, IDS = 50_256, 50_257
#: White space that can stand inside a word, such as a no-break space.
INNER_SPACE = re.compile(r"\s")
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


@lru_cache(maxsize=1)
def _encoder(ranks: bytes) -> tuple:
    """The tokenizer, and which ids begin with a space: the first of each word."""
    import tiktoken  # only scoring needs it, and only on the executors

    table = {base64.b64decode(a): int(b) for a, b in map(bytes.split, ranks.splitlines())}
    begins = np.zeros(IDS, bool)
    begins[[i for piece, i in table.items() if piece.startswith(b" ")]] = True
    return tiktoken.Encoding("words", pat_str=PATTERN, mergeable_ranks=table, special_tokens={}), begins


def subwords(data: np.ndarray, offsets: np.ndarray, ranks: bytes) -> list[np.ndarray]:
    """Subword ids of each text of a slice: its words, lower-cased A-Z, and an end.

    Each different word is encoded once.
    """
    encoder, begins = _encoder(ranks)
    starts, ends, row = word_spans(data, offsets)
    hashes = span_hashes(prefix_sums(data, fold_case=True), starts, ends)
    _, first, which = np.unique(hashes, return_index=True, return_inverse=True)
    raw = data.tobytes()
    pieces = [" " + raw[starts[i] : ends[i]].lower().decode("utf-8", "replace") for i in first]
    found, begin, total = [np.zeros(0, np.int64)], [np.zeros(0, np.int64)], 0
    # Words are encoded joined, as each begins with a space; one that holds white space itself goes alone.
    for alone, run in groupby(pieces, lambda piece: INNER_SPACE.search(piece, 1) is not None):
        for text in run if alone else ["".join(run)]:
            found.append(np.array(encoder.encode_ordinary(text), np.int64))
            begin.append(total + (np.zeros(1, np.int64) if alone else np.flatnonzero(begins[found[-1]])))
            total += len(found[-1])
    ids, begin = np.concatenate(found), np.concatenate(begin)
    size = np.diff(np.append(begin, len(ids)))
    counts = size[which]
    within = np.arange(counts.sum()) - np.repeat(np.cumsum(counts) - counts, counts)
    flat = ids[np.repeat(begin[which], counts) + within]
    cuts = np.cumsum(np.bincount(row, counts, len(offsets) - 1).astype(np.int64))[:-1]
    return [np.append(x, END) for x in np.split(flat, cuts)]


def _block_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Each block's distinct words, and how often its training documents have them."""
    for batch in batches:
        blocks = batch.column("block").to_numpy()
        learns = ~batch.column("held_out").to_numpy(zero_copy_only=False)
        for block in np.unique(blocks):
            rows = np.flatnonzero(blocks == block)
            found, counted = [np.zeros(0, np.uint64)], [np.zeros(0, bool)]
            for first, _, data, offsets in slices(batch.column("text").slice(rows[0], rows[-1] - rows[0] + 1)):
                starts, ends, row = word_spans(data, offsets)
                found.append(span_hashes(prefix_sums(data, fold_case=True), starts, ends))
                counted.append(learns[rows[0] + first + row])
            words, at = np.unique(np.concatenate(found), return_inverse=True)
            times = np.bincount(at, np.concatenate(counted), len(words)).astype(np.int64)
            yield pa.record_batch([pa.array(np.full(len(words), block)), pa.array(words.view(np.int64)), pa.array(times)], names=["block", "word", "times"])


def _with_ids(ranks) -> Callable:
    """Add to each text its subword ids."""

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, end, data, offsets in slices(batch.column("text")):
                ids = subwords(data, offsets, ranks.value)
                column = lists(np.array([len(x) for x in ids]), np.concatenate(ids).astype(np.int32))
                yield pa.record_batch([*batch.slice(first, end - first).columns, column], names=[*batch.schema.names, "ids"])

    return add


def _flat(batch: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
    """All ids of a batch of texts, and the length of each text."""
    ids = batch.column("ids")
    return ids.flatten().to_numpy(), ids.value_lengths().to_numpy()


def _counts(batches: Iterator[pa.RecordBatch], places: Callable) -> Iterator[pa.RecordBatch]:
    """How often each place occurs, in parts of about ``COUNTED_IDS`` ids however long the texts are."""
    for batch in batches:
        part = np.cumsum(batch.column("ids").value_lengths().to_numpy().astype(np.int64)) // COUNTED_IDS
        cuts = np.flatnonzero(np.diff(part, prepend=-1, append=-1))
        for first, end in zip(cuts[:-1].tolist(), cuts[1:].tolist(), strict=True):
            at, n = np.unique(places(*_flat(batch.slice(first, end - first))), return_counts=True)
            yield pa.record_batch([pa.array(at.astype(np.int64)), pa.array(n.astype(np.int64))], names=["at", "n"])


def _gather(parts: DataFrame, size: int) -> np.ndarray:
    """The sums of ``n`` by ``at``, as an array of ``size``."""
    found, out = parts.groupBy("at").agg(F.sum("n").alias("n")).toArrow(), np.zeros(size, np.int64)
    out[found["at"].to_numpy()] = found["n"].to_numpy()
    return out


def train_model(texts: DataFrame) -> AttentionModel:
    """An attention model of all ``texts``: ``ids``, and ``round``, the round that each is for.

    What reaches the driver is bounded by the vocabulary and the weights.
    """
    spark = texts.sparkSession.sparkContext
    ids = texts.select("ids")
    counts = _gather(ids.mapInArrow(lambda x: _counts(x, lambda i, n: i), "at long, n long"), IDS)
    column = neighbour_columns(counts)
    near = ids.mapInArrow(lambda x: _counts(x, lambda i, n: neighbour_places(i, n, column)), "at long, n long")
    model = AttentionModel().begin(counts, _gather(near, IDS * SIDES))
    steps = int(counts.sum()) / (BATCH * STRIDE)
    passes = max(1, round(LEAST_STEPS / max(steps, ROUNDS)))
    learners = max(1, int(steps / ROUNDS / LEARNER_STEPS))
    shared = spark.broadcast(model)
    for turn in range(ROUNDS):
        weights, rate = model.weights, 0.01 * (1 - turn / ROUNDS)

        def learn(batches: Iterator[pa.RecordBatch], weights=weights, rate=rate) -> Iterator[pa.RecordBatch]:
            own = copy(shared.value)
            own.weights = weights
            seen = own.learn((np.split(i, np.cumsum(n)[:-1]) for i, n in map(_flat, _small(batches)) for _ in range(passes)), rate)
            # The last entry counts the windows.
            sums = np.append(np.rint(own.weights.astype(float) * UNIT).astype(np.int64), 1) * seen
            yield pa.record_batch([pa.array(np.arange(len(sums))), pa.array(sums)], names=["at", "n"])

        sums = _gather(texts.where(F.col("round") == turn).select("ids").coalesce(learners).mapInArrow(learn, "at long, n long"), len(weights) + 1)
        if sums[-1]:
            model.weights = sums[:-1] / sums[-1] / UNIT
    return model


def _small(batches: Iterator[pa.RecordBatch], rows: int = 512) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for first in range(0, batch.num_rows, rows):
            yield batch.slice(first, rows)


def score_documents(docs: DataFrame, held_out: Column, work: Workspace, tokenizers: str | None = None) -> DataFrame:
    """Score every whole text of ``docs`` (``doc_id``, ``text``), learning from those not ``held_out``.

    A text is its words, A-Z lower-cased, and one end, which counts as a token.
    Returns ``doc_id``, ``held_out``, ``n_tokens``, ``n_known`` (tokens that training
    documents have), ``train_tokens``, ``base_score`` (log10 probability by word
    frequency, one added to each count) and ``score`` (log10 probability by the
    attention model).  Null texts count as empty: just an end.  ``tokenizers`` is the
    folder of the subword vocabulary, ``TOKENIZER_DIR`` unless given.
    """
    with open(os.path.join(tokenizers or os.environ["TOKENIZER_DIR"], RANKS), "rb") as file:
        ranks = docs.sparkSession.sparkContext.broadcast(file.read())
    row = F.monotonically_increasing_id()
    parts = work.parquet(
        docs.select(
            F.col("doc_id").cast("long").alias("doc_id"), F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text"),
            F.coalesce(held_out, F.lit(False)).alias("held_out"), F.floor(row / BLOCK_ROWS).alias("block"), (row % ROUNDS).alias("round"),
        ).mapInArrow(_with_ids(ranks), "doc_id long, text string, held_out boolean, block long, round long, ids array<int>"),
        "parts",
    )
    words = work.parquet(parts.select("block", "held_out", "text").mapInArrow(_block_words, "block long, word long, times long"), "words")
    totals = words.groupBy("word").agg(F.sum("times").alias("times"))
    tokens, distinct = totals.agg(F.coalesce(F.sum("times"), F.lit(0)), F.expr("count_if(times > 0)")).first()
    learned = parts.where("NOT held_out").count()
    tokens, distinct = tokens + learned, distinct + (learned > 0)
    model = docs.sparkSession.sparkContext.broadcast(train_model(parts.where("NOT held_out")))
    bottom = np.log10(tokens + distinct + 1)

    def score(block: pd.DataFrame, known: pd.DataFrame) -> pd.DataFrame:
        known = known.sort_values("word")
        names, times = known["word"].to_numpy(np.int64), known["total"].to_numpy(np.int64)
        n_tokens, n_known, base, scores = [], [], [], []
        for first, end, data, offsets in slices(pa.array(block["text"], pa.string())):
            starts, ends, row = word_spans(data, offsets)
            count = times[np.searchsorted(names, span_hashes(prefix_sums(data, fold_case=True), starts, ends).view(np.int64))]
            size = end - first
            n_tokens.append(np.bincount(row, minlength=size) + 1)
            n_known.append(np.bincount(row, count > 0, size) + (learned > 0))
            base.append(np.bincount(row, np.log10(count + 1), size) + np.log10(learned + 1) - n_tokens[-1] * bottom)
            scores.append(model.value.score(subwords(data, offsets, ranks.value)))
        join = lambda x: np.concatenate([np.zeros(0), *x])
        return pd.DataFrame(
            {
                "doc_id": block["doc_id"], "held_out": block["held_out"], "n_tokens": join(n_tokens).astype(np.int64),
                "n_known": join(n_known).astype(np.int64), "train_tokens": tokens, "base_score": join(base), "score": join(scores),
            }
        )

    known = words.select("block", "word").join(totals.withColumnRenamed("times", "total"), "word")
    return parts.drop("round", "ids").groupBy("block").cogroup(known.groupBy("block")).applyInPandas(
        score, "doc_id long, held_out boolean, n_tokens long, n_known long, train_tokens long, base_score double, score double"
    )
