"""The line-by-line quality classifier, against sums over all labellings and on texts held out."""

import random
from itertools import product

import numpy as np
import pyarrow as pa

from linkrank.llm.line_quality import line_features, marginals, score_quality, train
from linkrank.llm.text import slices


def test_marginals_equal_sums_over_all_labellings():
    rng = np.random.default_rng(4)
    sizes = [1, 5, 2, 7, 1]
    text = np.repeat(np.arange(len(sizes)), sizes)
    node, turn = rng.normal(size=len(text)) * 2, rng.normal(size=(2, 2))
    good, pairs = marginals(text, node, turn)
    at = 0
    for size in sizes:
        own, total = node[at : at + size], 0
        expected, expected_pairs = np.zeros(size), np.zeros((size, 2, 2))
        for labels in product((0, 1), repeat=size):
            weight = np.exp(sum((b - 0.5) * n for b, n in zip(labels, own)) + sum(turn[a, b] for a, b in zip(labels, labels[1:])))
            total += weight
            expected += weight * np.array(labels)
            for i in range(1, size):
                expected_pairs[i, labels[i - 1], labels[i]] += weight
        assert np.allclose(good[at : at + size], expected / total) and np.allclose(pairs[at : at + size], expected_pairs / total)
        at += size


def test_features_of_lines():
    texts = pa.array(["One two two\n\n \nAB 12 #", None, "", " \n", "x\ny"])
    (_, _, data, offsets), = slices(texts)
    text, size, features = line_features(data, offsets)
    assert text.tolist() == [0, 0, 1, 2, 3, 4, 4] and size.tolist() == [11, 7, 1, 1, 1, 1, 1]
    assert np.allclose(features[0], [np.log(4), np.log1p(11 / 3), 1 / 11, 0, 0, 0, 0, 1 / 3, 0])
    assert np.allclose(features[1, 2:5], [2 / 7, 2 / 7, 1 / 7]) and not features[2:5].any()


def _text(rnd: random.Random, good: bool) -> str:
    """Made-up lines: plain words, or words with symbols behind them; one line in eight is of the other sort."""
    line = lambda plain: " ".join(f"{rnd.choice(['river', 'stone', 'cloud', 'paper', 'green'])}{'' if plain else rnd.choice('#$%&*') * 3}" for _ in range(rnd.randint(4, 12)))
    return "\n".join(line(good != (rnd.random() < 0.125)) for _ in range(rnd.randint(1, 9)))


def test_held_out_texts_and_odd_rows(spark):
    rnd = random.Random(7)
    truth = {i: i % 4 != 0 for i in range(600)}
    rows = [(i, _text(rnd, good), "clash") for i, good in truth.items()]
    odd = [(1000, None, None), (1001, "", None), (1001, "", None), (1002, "word\n" * 400_000, None), (None, "river", None)]
    docs = spark.createDataFrame(rows + odd, "doc_id long, text string, score string")
    labels = [(i, int(good)) for i, good in truth.items() if i % 3] + [(1000, None), (None, 1), (5555, 0)]
    model = train(docs, spark.createDataFrame(labels, "doc_id long, quality int"), steps=60)
    found = score_quality(docs, model).collect()
    assert len(found) == len(rows) + len(odd) and all(0 <= r["score"] <= 1 for r in found)
    held_out = [r for r in found if r["doc_id"] is not None and r["doc_id"] < 600 and r["doc_id"] % 3 == 0]
    assert sum((r["score"] >= 0.5) == truth[r["doc_id"]] for r in held_out) >= 0.95 * len(held_out)
    assert len({r["score"] for r in found if r["doc_id"] in (1000, 1001)}) == 1


def test_without_both_classes(spark):
    docs = spark.createDataFrame([(1, "a"), (2, "b")], "doc_id long, text string")
    labels = spark.createDataFrame([(1, 1)], "doc_id long, quality int")
    score = lambda labels: score_quality(docs, train(docs, labels)).first()["score"]
    assert score(labels) > 0.9 and score(labels.where("false")) == 0.5
    assert score_quality(docs.where("false"), train(docs, labels)).collect() == []
