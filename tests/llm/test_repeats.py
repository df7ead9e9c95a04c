"""Repeated passages where many documents share a line."""

import random

import numpy as np

from linkrank.llm import repeats


def test_merges_stay_small_when_a_short_line_is_everywhere(spark, work, monkeypatch):
    merge = repeats._merge

    def bounded(passages):
        assert len(passages) <= 2000, f"{len(passages)} passages in one merge"
        return merge(passages)

    monkeypatch.setattr(repeats, "_merge", bounded)
    monkeypatch.setattr(repeats, "MERGE_ROWS", 500)
    monkeypatch.setattr(repeats, "SHARD_BYTES", 1 << 12)
    rnd = random.Random(8)
    some = lambda size: "".join(rnd.choice("abcdefghij ") for _ in range(size))
    line, long = some(150), some(260)
    docs = [(i, some(300) + line + some(300)) for i in range(120)] + [(500 + i, some(5000 * i) + long) for i in range(3)]
    found = repeats.without_repeats(spark.createDataFrame(docs, "doc_id long, text string"), work).collect()
    assert {r["doc_id"]: r["n_removed"] for r in found} == {i: 260 if i >= 500 else 0 for i, _ in docs}


def test_passages_to_merge_travel_as_the_text_they_share():
    rnd = random.Random(9)
    text = bytes(rnd.choice(b"abcdefghij ") for _ in range(5000))
    names = np.unique(repeats.passage_names(np.frombuffer(text, np.uint8), 200)[0].view(np.int64))
    part = {"id": 7, "start": 30, "part": text, "copies": 1, "names": names, "docs": np.full(len(names), 2)}
    found = repeats._search([part], 200).to_pandas()
    assert (found["stop"] - found["start"]).sum() == 4801
    assert len(found) == len(names)
    assert found["text"].str.len().sum() < 5 * len(text)
