"""A toxicity classifier that does not hold the mention of a group against a text.

The model is a logistic regression on the presence of words and word beginnings.
Labelled texts that name a group are rendered a second time with another group's name
in its place, and a difference between both scores is penalised while training, so a
group's name cannot become evidence by itself.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linkrank.llm.samples import labelled_sample
from linkrank.llm.text import lists, mix, prefix_sums, slices, span_hashes, word_spans
from linkrank.workspace import Workspace

#: Names of groups; within a line, each may stand for any other.
IDENTITY_TERMS = (
    ("women", "men", "girls", "boys", "frauen", "männer", "femmes", "hommes", "mujeres", "hombres"),
    ("muslims", "christians", "jews", "hindus", "buddhists", "atheists", "muslim", "christian", "jewish", "hindu"),
    ("black", "white", "asian", "african", "european", "latino", "arab", "turkish", "polish", "mexican"),
    ("gay", "lesbian", "straight", "bisexual", "transgender"),
    ("immigrants", "refugees", "foreigners", "natives", "disabled", "elderly"),
)
#: Bytes of a word's beginning that count as features, beside the whole word.
BEGINNINGS = (4, 5, 6)
SAMPLE_PER_CLASS = 4_000
FEATURES = 4_096
SLOT_BITS = 20


def features(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Row and hash of every word and word beginning of a slice of texts; A-Z count as a-z."""
    starts, ends, row = word_spans(data, offsets)
    sums = prefix_sums(data, fold_case=True)
    found = [span_hashes(sums, starts, ends)]
    for length in BEGINNINGS:
        longer = starts + length <= ends
        begin = mix(span_hashes(sums, starts, np.minimum(starts + length, ends)) ^ np.uint64(length))
        found.append(np.where(longer, begin, np.uint64(0)))
    return np.tile(row, len(found)), np.concatenate(found)


def swap_terms(text: str) -> str | None:
    """The text with every group's name replaced by the next of its line; null if it names none."""
    following = {term: line[(i + 1) % len(line)] for line in IDENTITY_TERMS for i, term in enumerate(line)}
    swapped, times = re.subn(r"\w+", lambda m: following.get(m[0].lower(), m[0]), text)
    return swapped if times and swapped != text else None


@dataclass
class Model:
    """Weights by slot of a hash table; ``marks`` holds the hash each slot stands for, 0 for none."""

    marks: np.ndarray
    weights: np.ndarray
    bias: float

    def score(self, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        row, found = features(data, offsets)
        slot = (found >> np.uint64(64 - SLOT_BITS)).astype(np.int64)
        hit = (self.marks[slot] == found) & (found != 0)
        seen = np.unique((row[hit].astype(np.int64) << SLOT_BITS) | slot[hit])
        logit = self.bias + np.bincount(seen >> SLOT_BITS, self.weights[seen & ((1 << SLOT_BITS) - 1)], minlength=len(offsets) - 1)
        return 1 / (1 + np.exp(-np.clip(logit, -60, 60)))


def _bags(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Distinct features of each text; those its counterfactual lacks, and those it adds."""
    for batch in batches:
        texts = [t or "" for t in batch.column("text").to_pylist()]
        bags = []
        for side in (texts, [swap_terms(t) or t for t in texts]):
            bags.append([])
            for first, end, data, offsets in slices(pa.array(side, pa.string())):
                row, own = features(data, offsets)
                order = np.argsort(row, kind="stable")
                for bag in np.split(own[order], np.searchsorted(row[order], np.arange(1, end - first))):
                    bag = np.unique(bag)
                    bags[-1].append(bag[bag != 0])
        own, swapped = bags
        lost = [np.setdiff1d(a, b, assume_unique=True) for a, b in zip(own, swapped, strict=True)]
        added = [np.setdiff1d(b, a, assume_unique=True) for a, b in zip(own, swapped, strict=True)]
        columns = [lists(np.array([len(x) for x in side], np.int64), np.concatenate([np.zeros(0, np.uint64), *side]).view(np.int64)) for side in (own, lost, added)]
        yield pa.record_batch([batch.column("doc_id"), batch.column("toxic"), *columns], names=["doc_id", "toxic", "bag", "lost", "added"])


class _Rows:
    """A matrix of few entries per row, given by the column numbers of each row's ones."""

    def __init__(self, ones: list[np.ndarray], width: int):
        self.height, self.width = len(ones), width
        self.row = np.repeat(np.arange(len(ones)), [len(x) for x in ones])
        self.column = np.concatenate([np.zeros(0, np.int64), *ones]).astype(np.int64)

    def times(self, by_column: np.ndarray) -> np.ndarray:
        return np.bincount(self.row, by_column[self.column], self.height)

    def turned_times(self, by_row: np.ndarray) -> np.ndarray:
        return np.bincount(self.column, by_row[self.row], self.width)


def train(docs: DataFrame, labels: DataFrame, work: Workspace, per_class: int = SAMPLE_PER_CLASS, fairness: float = 10.0, steps: int = 300) -> Model:
    """Fit the model to ``docs`` (``doc_id``, ``text``) by ``labels``: ``doc_id`` and ``toxic``, 0 or 1.

    At most ``per_class`` ids of each class are used, chosen by a hash of the id.
    Without labels of both classes, every text gets the score of the class there is, or 0.5.
    Texts stay on the executors; the driver gets the numbers of the chosen features.
    """
    empty = Model(np.zeros(1 << SLOT_BITS, np.uint64), np.zeros(1 << SLOT_BITS), 0.0)
    sample, totals = labelled_sample(docs.withColumn("doc_id", F.col("doc_id").cast("long")), labels, "toxic", per_class)
    if len(totals) < 2:
        empty.bias = {0: -4.0, 1: 4.0}.get(next(iter(totals), None), 0.0)
        return empty
    bags = work.parquet(sample.mapInArrow(_bags, "doc_id long, toxic long, bag array<long>, lost array<long>, added array<long>"), "bags")

    # The features that tell most: the log odds of being in a toxic text, in standard errors.
    used = {r["toxic"]: r["count"] for r in bags.groupBy("toxic").count().collect()}
    n_clean, n_toxic = used.get(0, 0), used.get(1, 0)
    counts = bags.select("toxic", F.explode("bag").alias("feature")).groupBy("feature").agg(
        (F.sum("toxic") + 0.5).alias("t"), (F.sum(1 - F.col("toxic")) + 0.5).alias("c")
    )
    odds = F.log(F.col("t") / (n_toxic + 1)) - F.log(F.col("c") / (n_clean + 1))
    strength = F.when(F.col("t") + F.col("c") >= 4, F.abs(odds) / F.sqrt(1 / F.col("t") + 1 / F.col("c"))).otherwise(0.0)
    best = counts.orderBy(strength.desc(), "feature").limit(FEATURES).select("feature").toPandas()["feature"]
    chosen = np.sort(best.to_numpy(np.int64))

    def number(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            columns = [batch.column("doc_id"), batch.column("toxic")]
            for name in ("bag", "lost", "added"):
                found = [np.flatnonzero(np.isin(chosen, x.values.to_numpy(zero_copy_only=False))) for x in batch.column(name)]
                columns.append(lists(np.array([len(x) for x in found], np.int64), np.concatenate([np.zeros(0, np.int64), *found]).astype(np.int32)))
            yield pa.record_batch(columns, names=["doc_id", "toxic", "bag", "lost", "added"])

    numbered = bags.mapInArrow(number, "doc_id long, toxic long, bag array<int>, lost array<int>, added array<int>")
    sample = numbered.toPandas().sort_values(["doc_id", "toxic"], kind="stable")
    truth = sample["toxic"].to_numpy(np.float64)
    x, lost, added = (_Rows(list(sample[name]), len(chosen)) for name in ("bag", "lost", "added"))

    if len(np.unique(truth)) < 2:  # the labels of one class belong to no document
        empty.bias = 4.0 * (2 * truth[0] - 1) if len(truth) else 0.0
        return empty
    share = truth.mean()
    true_share = totals[1] / (totals[0] + totals[1])
    weight = np.where(truth == 1, true_share / share, (1 - true_share) / (1 - share))
    w, bias = np.zeros(len(chosen)), float(np.log(true_share / (1 - true_share)))
    speed, moment = np.zeros(len(w) + 1), np.zeros(len(w) + 1)
    for step in range(1, steps + 1):
        error = weight * (1 / (1 + np.exp(-(x.times(w) + bias))) - truth)
        shift = lost.times(w) - added.times(w)
        grad = (x.turned_times(error) + fairness * (lost.turned_times(shift) - added.turned_times(shift))) / len(truth) + 1e-4 * w
        grad = np.append(grad, error.mean())
        speed, moment = 0.9 * speed + 0.1 * grad, 0.99 * moment + 0.01 * grad**2
        move = 0.05 * (speed / (1 - 0.9**step)) / (np.sqrt(moment / (1 - 0.99**step)) + 1e-8)
        w, bias = w - move[:-1], bias - float(move[-1])
    marks = chosen.view(np.uint64)
    slot = (marks >> np.uint64(64 - SLOT_BITS)).astype(np.int64)
    strong = np.argsort(np.abs(w), kind="stable")  # of two features in one slot, the stronger stays
    empty.marks[slot[strong]], empty.weights[slot[strong]], empty.bias = marks[strong], w[strong], bias
    return empty


def score_toxicity(docs: DataFrame, model: Model, threshold: float = 0.3) -> DataFrame:
    """``doc_id``, ``score`` (0 to 1) and ``predicted`` (0 or 1) for every row of ``docs``; whole texts count.

    Only the text is looked at.  A null text counts as empty and gets the score of a
    text without any known word.
    """

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [model.score(data, offsets) for _, _, data, offsets in slices(batch.column(1))]
            if found:
                yield pa.record_batch([batch.column(0), pa.array(np.concatenate(found))], names=["doc_id", "score"])

    scored = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    return scored.mapInArrow(score, "doc_id long, score double").withColumn("predicted", (F.col("score") >= threshold).cast("int"))
