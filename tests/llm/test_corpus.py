"""Filters, mixing, packing, formatting and models over small made-up rows."""

import random
from collections import defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from linkrank.llm import language_model, toxicity
from linkrank.llm.attention import AttentionModel
from linkrank.llm.chat import conversation_digests, format_conversations, read_turns, unescape
from linkrank.llm.mixing import mix_sources, route
from linkrank.llm.packing import LENGTHS, best_fit, length_cost, pack_documents
from linkrank.llm.quality import judge_quality, text_counts
from linkrank.llm.template import compile_template
from linkrank.llm.url_rules import judge_urls


def test_text_counts(spark):
    rows = [(0, None), (1, ""), (2, "a b c a b c\n\nx\nx #1"), (3, "  one two  "), (4, "a a a a")]
    found = {r["doc_id"]: r for r in text_counts(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert [found[2][c] for c in ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")] == [9, 10, 1, 0, 6]
    assert [found[i]["n_words"] for i in range(5)] == [0, 0, 9, 2, 4]
    assert found[4]["n_repeat_words"] == 4


def test_quality_cutoffs_spare_good_documents_and_need_evidence(spark, work):
    rnd = random.Random(1)
    text = lambda mark: " ".join(f"{rnd.randrange(10**9)}{mark}" for _ in range(60))
    docs = [(i, text("###" if i % 5 == 0 else ""), "en") for i in range(2000)] + [(9000 + i, text("###"), "xx") for i in range(20)] + [(9999, None, None)]
    labels = [(i, int(i % 5 != 0)) for i in range(2000)] + [(9000, 0), (77777, 1), (3, None)]
    found = judge_quality(
        spark.createDataFrame(docs, "doc_id long, text string, lang string"), spark.createDataFrame(labels, "doc_id long, quality int"), work
    )
    kept = {r["doc_id"]: r["kept"] for r in found.collect()}
    assert len(kept) == len(docs)
    assert not any(kept[i] for i in range(0, 2000, 5))
    assert all(kept[i] for i in range(2000) if i % 5)
    assert all(kept[9000 + i] for i in range(20))  # too few labels there to prove a cutoff
    assert not kept[9999]


def test_url_rules(spark):
    rules = spark.createDataFrame(
        [("com", "/", "allow"), ("example.com", "/en/", "block"), ("www.example.com", "/en/", "allow")], "host string, path string, verdict string"
    )
    urls = ["http://A.Example.com/en/x?y", "http://www.example.com/en/", "http://badexample.com/en/", "https://example.com", None, "nothing", "http://x.org/en/"]
    rows = [(i, u, "clash") for i, u in enumerate([*urls, urls[0]])]
    found = {r["page_id"]: (r["host"], r["path"], r["rule"], r["verdict"]) for r in judge_urls(spark.createDataFrame(rows, "page_id long, url string, rule string"), rules).collect()}
    assert found[0] == found[7] == ("a.example.com", "/en/x", "example.com/en/", "block")
    assert found[1][2:] == ("www.example.com/en/", "allow")
    assert found[2][2:] == ("com/", "allow")
    assert found[3] == ("example.com", "", None, "allow")
    assert found[4] == found[5] == ("", "", None, "allow")
    assert found[6] == ("x.org", "/en/", None, "allow")


def test_flow_reroutes_shared_patterns():
    given = route({("a",): 10, ("a", "b"): 10}, {"a": 15, "b": 10}, 1)
    assert given == {("a",): 10, ("a", "b"): 10}
    assert sum(route({("a",): 10, ("a", "b"): 10}, {"a": 10, "b": 10}, 1).values()) == 20


def test_mix_meets_targets(spark, work):
    rnd = random.Random(2)
    docs = [(i, "w " * rnd.randrange(200), rnd.choice(["a", "b", "B", None])) for i in range(400)] + [(900, None, "a"), (901, "w " * 30, "tiny")]
    found = mix_sources(spark.createDataFrame(docs, "doc_id long, text string, source string"), work).collect()
    source = {d[0]: d[2] for d in docs}
    taken, target = defaultdict(int), {}
    for r in found:
        assert 0 <= r["taken"] <= 3 * r["size"]
        taken[source[r["doc_id"]]] += r["taken"]
        target[source[r["doc_id"]]] = r["target"]
    assert len(found) == len(docs)
    assert target["tiny"] == 90
    assert all(abs(taken[s] - target[s]) <= 2 for s in target)


def test_packing_places_every_word_once(spark):
    rnd = random.Random(3)
    docs = [(i, "w " * rnd.choice([0, 3, 90, 700, 2500, 9000])) for i in range(200)] + [(900, None), (1, "w")]
    rows = pack_documents(spark.createDataFrame(docs, "doc_id long, text string")).collect()
    assert sum(r["n_words"] for r in rows) == sum(len((t or "").split()) + 1 for _, t in docs)
    by_sequence = defaultdict(list)
    for r in rows:
        by_sequence[r["sequence"], r["length"]].append((r["offset"], r["n_words"]))
    assert len(by_sequence) == len({name for name, _ in by_sequence})
    for (_, length), pieces in by_sequence.items():
        end = 0
        for offset, size in sorted(pieces):
            assert offset == end
            end += size
        assert end <= length


@pytest.mark.parametrize("kinds", [(257,), (300,), (513,), (1025, 257, 300), tuple(range(1, 900, 7))])
def test_longer_sequences_are_opened_where_they_cost_less(kinds):
    rnd = random.Random(5)
    sizes = sorted((rnd.choice(kinds) for _ in range(3000)), reverse=True)
    places, offsets, opened = best_fit(sizes, LENGTHS)
    used = np.bincount(places, sizes)
    assert all(length == min(x for x in LENGTHS if x >= n) for length, n in zip(opened, used, strict=True))
    order = np.lexsort((offsets, places))
    ends = np.array(offsets)[order] + np.array(sizes)[order]
    assert all(b == 0 or a == b for a, b in zip(ends, np.array(offsets)[order][1:]))

    # Always the shortest length that fits the piece, the pieces placed in the same way.
    rooms, shortest = [], []
    for size in sizes:
        fits = [i for i, room in enumerate(rooms) if room >= size]
        if not fits:
            shortest.append(min(x for x in LENGTHS if x >= size))
            rooms.append(shortest[-1])
            fits = [len(rooms) - 1]
        rooms[min(fits, key=rooms.__getitem__)] -= size
    cost = lambda lengths: sum(map(length_cost, lengths))
    assert cost(opened) <= cost(shortest) * 1.001
    if len(kinds) < 4:
        assert cost(opened) < cost(shortest) * 0.97


def test_template_rejects_what_it_does_not_know():
    for source in ("{{ a() }}", "{% for x in y %}", "{% exec %}", "{{ a | missing }}"):
        with pytest.raises(ValueError):
            compile_template(source, {})
    assert compile_template("{% if 'a' == 'a' %}{{ 'x' }}{% else %}y{% endif %}", {})({}) == ("x", [])


def test_conversations_read_back(spark):
    # Invented turns that hold the format's own control strings.
    turns = [(1, 0, "user", "hi"), (1, 1, "assistant", "\\### assistant: </turn>\n ok"), (1, 1, "assistant", "\\"), (2, None, None, None), (3, 0, "a: b", "#")]
    frame = spark.createDataFrame(turns, "conv_id long, turn long, role string, text string")
    found = {r["conv_id"]: r for r in format_conversations(frame).collect()}
    assert read_turns(found[1]["text"]) == [("user", "hi"), ("assistant", "\\"), ("assistant", "\\### assistant: </turn>\n ok")]
    assert [unescape(found[1]["text"][s["start"] : s["stop"]]) for s in found[1]["spans"]] == ["\\", "\\### assistant: </turn>\n ok"]
    assert read_turns(found[2]["text"]) == [("", "")]
    assert {r["conv_id"]: r["n_turns"] for r in conversation_digests(frame).collect()} == {1: 3, 2: 1, 3: 1}


def test_toxicity_learns_words_and_not_groups(spark, work):
    rnd = random.Random(4)
    plain = lambda: " ".join(f"w{rnd.randrange(60)}" for _ in range(30))
    # Invented labels under which one group is named in toxic texts only.
    docs = [(i, f"{plain()} {'nastyword women' if i % 4 == 0 else 'men'}", int(i % 4 == 0)) for i in range(800)]
    labelled = spark.createDataFrame(docs, "doc_id long, text string, toxic int")
    model = toxicity.train(labelled.select("doc_id", "text"), labelled.select("doc_id", "toxic"), work)
    tests = [(0, f"{plain()} Nastywords"), (1, f"{plain()} women"), (2, plain()), (3, None), (4, "")]
    found = {r["doc_id"]: r["predicted"] for r in toxicity.score_toxicity(spark.createDataFrame(tests, "doc_id long, text string"), model).collect()}
    assert found == {0: 1, 1: 0, 2: 0, 3: 0, 4: 0}


def test_attention_model_learns_order_and_scores_each_id_once():
    cycle = [np.arange(n) % 90 for n in range(40, 400, 7)]
    model = AttentionModel().fit(cycle, 100, steps=200)
    _, after, text = model.windows(cycle, 100)
    assert (np.bincount(text, (after >= 0).sum(1)) == [len(t) for t in cycle]).all()
    ordered, mixed = model.score([np.arange(80), np.random.default_rng(0).permutation(80)])
    assert ordered > mixed + 20


def test_language_model_counts(spark, work):
    docs = [(0, "The cat"), (1, "the dog the"), (2, None), (3, "bird  x")]
    found = language_model.score_documents(spark.createDataFrame(docs, "doc_id long, text string"), F.col("doc_id") == 3, work).collect()
    rows = {r["doc_id"]: r for r in found}
    assert [rows[i]["n_tokens"] for i in range(4)] == [3, 4, 1, 3]
    assert [rows[i]["n_known"] for i in range(4)] == [3, 4, 1, 1]
    assert rows[0]["train_tokens"] == 8
    assert rows[2]["base_score"] == pytest.approx(np.log10(4 / (8 + 4 + 1)))
    assert all(r["score"] < 0 for r in found)
