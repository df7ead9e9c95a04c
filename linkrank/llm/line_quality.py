"""A quality classifier that judges texts line by line, each in the light of its neighbours.

A linear-chain conditional random field labels every line good or bad, from features of
the line and of the lines before and after it.  The probability that a line is good,
given all lines of the text, follows from a forward and a backward pass; a text's score
is the mean over its lines, weighted by their length.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linkrank.llm.samples import labelled_sample
from linkrank.llm.text import lists, prefix_sums, slices, span_hashes, word_spans

SAMPLE_PER_CLASS = 2_000
#: Labelled texts with more lines than this are not learned from.
SAMPLE_LINES = 500
FEATURES = ("size", "word_size", "capitals", "digits", "symbols", "stops", "other_letters", "repeated", "known_pairs")

_KINDS = np.zeros((5, 256), bool)
_KINDS[0, ord("A") : ord("Z") + 1] = True
_KINDS[1, ord("0") : ord("9") + 1] = True
_KINDS[2, [c for c in range(0x21, 0x7F) if not chr(c).isalnum() and chr(c) not in ".,;:?'\"()-"]] = True
_KINDS[3, [ord(c) for c in ".,;:?"]] = True
_KINDS[4, 0xC0:] = True  # first bytes of characters beyond ASCII


def _repeats(group: np.ndarray, value: np.ndarray) -> np.ndarray:
    """Whether each value occurred earlier in its group."""
    order = np.lexsort((value, group))
    same = np.zeros(len(order), bool)
    same[1:] = (group[order[1:]] == group[order[:-1]]) & (value[order[1:]] == value[order[:-1]])
    out = np.zeros(len(order), bool)
    out[order] = same
    return out


def line_features(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Text, length in bytes, and ``FEATURES`` of every line with a word, for a slice of texts.

    A text without words has one line of length 1, whose features are all 0.
    """
    starts, ends, row = word_spans(data, offsets)
    breaks = np.union1d(np.flatnonzero(data == 10) + 1, offsets)
    line = np.searchsorted(breaks, starts, side="right")
    new = np.flatnonzero(np.diff(line, prepend=-1))  # the first word of each line
    number = np.cumsum(np.diff(line, prepend=-1) != 0) - 1
    last = np.append(new[1:], len(line)) - 1 if len(new) else new
    first_byte, end_byte = starts[new], ends[last] if len(new) else new
    size = (end_byte - first_byte).astype(float)
    words = np.bincount(number, minlength=len(new)).astype(float)
    shares = []
    for kind in _KINDS:
        seen = np.concatenate(([0], np.cumsum(kind[data], dtype=np.int64)))
        shares.append((seen[end_byte] - seen[first_byte]) / np.maximum(size, 1))
    hashes = span_hashes(prefix_sums(data, fold_case=True), starts, ends)
    pairs = hashes.copy()
    pairs[1:] = hashes[1:] + hashes[:-1] * np.uint64(0x9E3779B97F4A7C15)
    pairs[new] ^= np.uint64(1)
    share = lambda hits: np.bincount(number, hits, len(new)) / np.maximum(words, 1)
    features = np.column_stack(
        [np.log1p(words), np.log1p(size / np.maximum(words, 1)), *shares, share(_repeats(number, hashes)), share(_repeats(row, pairs))]
    )
    empty = np.setdiff1d(np.arange(len(offsets) - 1), row)
    owner = np.concatenate((row[new], empty))
    order = np.argsort(owner, kind="stable")
    return owner[order], np.append(size, np.ones(len(empty)))[order], np.vstack((features, np.zeros((len(empty), len(FEATURES)))))[order]


def with_neighbours(text: np.ndarray, features: np.ndarray) -> np.ndarray:
    """Each line's features beside those of the lines before and after it, 0 at a text's edge, and a constant."""
    same = (text[1:] == text[:-1])[:, None]
    before, after = np.zeros_like(features), np.zeros_like(features)
    before[1:], after[:-1] = features[:-1] * same, features[1:] * same
    return np.hstack((features, before, after, np.ones((len(text), 1))))


def _products(steps: np.ndarray, place: np.ndarray) -> np.ndarray:
    """Running products of 2 x 2 matrices from each text's first line on, scaled; ``place`` is the line's number in its text.

    Every pass doubles how many lines a product covers, so a text of a million lines takes 20.
    """
    out, reach = steps.copy(), 1
    while reach <= (place.max() if len(place) else 0):
        at = np.flatnonzero(place >= reach)
        out[at] = np.einsum("nij,njk->nik", out[at - reach], out[at])
        out /= out.max(axis=(1, 2), keepdims=True)
        reach *= 2
    return out


def marginals(text: np.ndarray, node: np.ndarray, turn: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Probability that each line is good, and of each pair of labels of a line and the one before it.

    ``text`` is the text of each line, in order, ``node`` the log weight of the label good,
    and ``turn[a, b]`` that of label ``b`` after ``a``.  Pairs are 0 for a text's first line.
    """
    count = len(text)
    begins = np.flatnonzero(np.diff(text, prepend=-1))
    sizes = np.diff(np.append(begins, count))
    place = np.arange(count) - np.repeat(begins, sizes)
    weight = np.exp(np.column_stack((-node, node)) / 2)
    steps = np.exp(turn)[None] * weight[:, None, :]
    steps[place == 0] = weight[place == 0][:, None, :]
    forward = _products(steps, place)[:, 0]
    # Read from the end, the matrices are turned over; each line needs the product of those after it.
    back = _products(steps[::-1].transpose(0, 2, 1), (np.repeat(sizes, sizes) - 1 - place)[::-1])[::-1].transpose(0, 2, 1)
    backward = np.ones((count, 2))
    inner = np.flatnonzero(place > 0)
    backward[inner - 1] = back[inner].sum(2)
    both = forward * backward
    pairs = np.zeros((count, 2, 2))
    pairs[inner] = forward[inner - 1][:, :, None] * steps[inner] * backward[inner][:, None, :]
    pairs[inner] /= pairs[inner].sum(axis=(1, 2), keepdims=True)
    return both[:, 1] / both.sum(1), pairs


@dataclass
class LineModel:
    """Weights of the standardised features of a line and its neighbours, and of label changes."""

    mean: np.ndarray
    scale: np.ndarray
    weights: np.ndarray
    turn: np.ndarray

    def score(self, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        text, size, features = line_features(data, offsets)
        good, _ = marginals(text, self.node(with_neighbours(text, (features - self.mean) / self.scale)), self.turn)
        count = len(offsets) - 1
        return np.clip(np.bincount(text, good * size, count) / np.bincount(text, size, count), 0, 1)

    def node(self, x: np.ndarray) -> np.ndarray:
        return np.clip(x @ self.weights, -30, 30)


def train(docs: DataFrame, labels: DataFrame, per_class: int = SAMPLE_PER_CLASS, steps: int = 120) -> LineModel:
    """Fit the field to ``labels``: ``doc_id`` and ``quality``, 1 for good texts and 0 for bad ones.

    Every line of a labelled text takes the text's label.  At most ``per_class`` texts of each
    class are learned from, and none of more than ``SAMPLE_LINES`` lines.  Without texts of
    both classes, every text gets the score of the class there is, or 0.5.
    """

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, end, data, offsets in slices(batch.column("text")):
                text, _, features = line_features(data, offsets)
                counts = np.bincount(text, minlength=end - first)
                few = pa.array(counts <= SAMPLE_LINES)
                values = lists(counts * len(FEATURES), features.ravel().astype(np.float32))
                named = batch.slice(first, end - first)
                yield pa.record_batch([named.column("doc_id"), named.column("quality"), values], names=["doc_id", "quality", "lines"]).filter(few)

    sample, totals = labelled_sample(docs.withColumn("doc_id", F.col("doc_id").cast("long")), labels, "quality", per_class)
    rows = sample.mapInArrow(measure, "doc_id long, quality long, lines array<float>").toPandas().sort_values(["doc_id", "quality"], kind="stable")
    width = len(FEATURES)
    model = LineModel(np.zeros(width), np.ones(width), np.zeros(3 * width + 1), np.zeros((2, 2)))
    truth = rows["quality"].to_numpy(np.int64)
    if len(np.unique(truth)) < 2:
        model.weights[-1] = {0: -8.0, 1: 8.0}.get(truth[0] if len(truth) else None, 0.0)
        return model
    features = np.concatenate(list(rows["lines"])).astype(float).reshape(-1, width)
    text = np.repeat(np.arange(len(rows)), [len(x) // width for x in rows["lines"]])
    model.mean, model.scale = features.mean(0), features.std(0) + 1e-3
    x = with_neighbours(text, (features - model.mean) / model.scale)
    label = truth[text]
    share = totals[1] / (totals[0] + totals[1])
    per_text = np.where(truth == 1, share / truth.mean(), (1 - share) / (1 - truth.mean())) / np.bincount(text)
    weight = per_text[text] / per_text.sum()
    inner = np.flatnonzero(text[1:] == text[:-1]) + 1
    kept = np.zeros((len(text), 2, 2))
    kept[inner, label[inner], label[inner]] = 1
    speed, moment = np.zeros(len(model.weights) + 4), np.zeros(len(model.weights) + 4)
    for step in range(1, steps + 1):
        good, pairs = marginals(text, model.node(x), model.turn)
        slope = np.append(x.T @ (weight * (good - label)), ((pairs - kept) * weight[:, None, None]).sum(0).ravel())
        slope += 1e-3 * np.append(model.weights, model.turn.ravel())
        speed, moment = 0.9 * speed + 0.1 * slope, 0.99 * moment + 0.01 * slope**2
        move = 0.1 * (speed / (1 - 0.9**step)) / (np.sqrt(moment / (1 - 0.99**step)) + 1e-8)
        model.weights = model.weights - move[:-4]
        model.turn = model.turn - move[-4:].reshape(2, 2)
    return model


def score_quality(docs: DataFrame, model: LineModel, threshold: float = 0.3) -> DataFrame:
    """``doc_id``, ``score`` (0 to 1, higher for good texts) and ``predicted`` (0 or 1) for every row of ``docs``.

    Only the text is looked at, the whole of it.  A null text counts as empty, and an
    empty one as a single line without words.
    """

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [model.score(data, offsets) for _, _, data, offsets in slices(batch.column(1))]
            if found:
                yield pa.record_batch([batch.column(0), pa.array(np.concatenate(found))], names=["doc_id", "score"])

    scored = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    return scored.mapInArrow(score, "doc_id long, score double").withColumn("predicted", (F.col("score") >= threshold).cast("int"))
