"""What the attention model learns from, and how far back it looks."""

import os
import random
import re
from statistics import median

import numpy as np
import pyarrow as pa
from pyspark.sql import functions as F

from linkrank.llm import language_model
from linkrank.llm.attention import AttentionModel
from linkrank.llm.text import slices


def test_language_model_learns_from_every_training_document(spark, work):
    rnd = random.Random(6)
    common = ["the", "and", *map(str, range(100, 400))]
    rare = ["volcano", "piano", "lawyer", "diamond", "chocolate", "satellite", "hospital", "umbrella", "tennis", "guitar", "dragon"]
    absent = ["camera", "bishop", "kitchen", "elephant", "soldier", "orange", "cinema"]
    docs = [(i, " ".join(rnd.choice(common) for _ in range(20))) for i in range(6000)]
    for i, word in enumerate(rare):  # one training document each
        docs[i * 499] = (i * 499, f"the {word} and the {word}")
    docs += [(9000 + i, f"the {word}") for i, word in enumerate(rare + absent)]
    frame = spark.createDataFrame(docs, "doc_id long, text string")
    found = {r["doc_id"]: r["score"] for r in language_model.score_documents(frame, F.col("doc_id") >= 9000, work).collect()}
    scores = [found[9000 + i] for i in range(len(rare + absent))]
    assert median(scores[: len(rare)]) > median(scores[len(rare) :]) + 1


def test_long_texts_are_counted_in_parts():
    sizes, seen = [300_000, 900_000, 5, 700_000, 2_500_000, 0, 1], []
    ids = pa.ListArray.from_arrays(np.cumsum([0, *sizes]).astype(np.int32), pa.array(np.arange(sum(sizes), dtype=np.int32) % 11))
    places = lambda flat, lengths: seen.append(len(flat)) or flat
    found = np.zeros(11, int)
    for part in language_model._counts([pa.record_batch([ids], names=["ids"])], places):
        found[part["at"].to_numpy()] += part["n"].to_numpy()
    assert found.tolist() == np.bincount(np.arange(sum(sizes)) % 11).tolist()
    assert max(seen) <= max(sizes) + language_model.COUNTED_IDS and len(seen) > 2


def test_attention_reaches_over_thirty_ids_back():
    rng = np.random.default_rng(3)
    model = AttentionModel().fit([rng.integers(0, 50, 200) for _ in range(20)], 50, steps=20)
    text = rng.integers(0, 50, 150)
    last = lambda ids: np.diff(model.score([ids[:-1], ids]))[0]
    for place in range(len(text) - 32, len(text) - 1):
        other = text.copy()
        other[place] = (other[place] + 1) % 50
        assert abs(last(other) - last(text)) > 1e-9


def test_words_of_unicode_white_space_keep_their_subwords():
    """Made-up texts of words that consist of, or hold, spaces other than those between words."""
    with open(os.path.join(os.environ["TOKENIZER_DIR"], language_model.RANKS), "rb") as file:
        ranks = file.read()
    spaces = [chr(c) for c in range(0x80, 0x3100) if chr(c).isspace()]
    texts = ["\xa0 \xa0\xa0", "", " ".join(spaces), "a b c\xa0 \x1c d", *[f"{s} x {s}{s} y{s}z" for s in spaces]]
    for first, end, data, offsets in slices(pa.array(texts)):
        together = language_model.subwords(data, offsets, ranks)
        for i in range(first, end):
            words = [w for w in re.split(r"[\x20\x09-\x0D]+", texts[i]) if w]
            alone = [language_model.subwords(*_one(w), ranks)[0][:-1] for w in words]
            assert together[i].tolist() == [*np.concatenate([np.zeros(0, int), *alone]).tolist(), language_model.END]


def _one(word: str) -> tuple[np.ndarray, np.ndarray]:
    data = np.frombuffer(word.encode(), np.uint8)
    return data, np.array([0, len(data)])
