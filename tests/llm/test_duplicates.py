"""Near duplicates, repeated passages and embeddings against brute force over made-up rows."""

import itertools
import random
import re
from collections import Counter

import numpy as np

from linkrank.llm import repeats
from linkrank.llm.jaccard import parity_bits, similar_documents, unequal_bits
from linkrank.llm.suffixes import common_prefixes, suffix_array
from linkrank.llm.vectors import similar_vectors
from linkrank.workspace import Workspace


def smallest_reachable(ids, links):
    root = {i: i for i in ids}
    changed = True
    while changed:
        changed = False
        for a, b in links:
            low = min(root[a], root[b])
            changed |= root[a] != low or root[b] != low
            root[a] = root[b] = low
    return root


def shingles(text, width):
    lower = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    words = re.findall(r"[^\x20\x09-\x0D]+", lower)
    return {tuple(words[i : i + width]) for i in range(max(1, len(words) - width + 1))} if words else set()


def test_similar_documents_match_brute_force(spark, work):
    rnd = random.Random(7)
    docs = [(900, None), (901, ""), (902, " \n\t"), (903, "One"), (904, "one")]
    for _ in range(40):
        text = [f"w{rnd.randrange(200)}" for _ in range(rnd.choice([2, 4, 7, 20, 60, 300]))]
        for _ in range(rnd.choice([1, 2, 6])):
            copy = list(text)
            for _ in range(rnd.randrange(0, 2 + len(copy) // 40)):
                copy[rnd.randrange(len(copy))] = "X"
            docs.append((len(docs), " ".join(copy)))
    sets = {i: shingles(t, 4) for i, t in docs}
    links = [
        (a, b) for a, b in itertools.combinations(sets, 2)
        if sets[a] and sets[b] and 100 * len(sets[a] & sets[b]) >= 85 * len(sets[a] | sets[b])
    ]
    root = smallest_reachable(sets, links)
    frame = spark.createDataFrame([(i, t, "clash") for i, t in docs], "doc_id long, text string, key string")
    found = {r["doc_id"]: (r["n_shingles"], r["component_id"]) for r in similar_documents(frame, work, 4, 85).collect()}
    assert links
    assert found == {i: (len(sets[i]), root[i]) for i in sets}


def test_relatives_of_a_group_link_as_brute_force_says(spark, work):
    rnd = random.Random(3)
    base, docs = [f"w{i}" for i in range(150)], []
    for i in range(120):
        copy = list(base)
        for _ in range(rnd.randrange(7)):
            at = rnd.randrange(len(copy))
            copy[at : at + rnd.choice([0, 1, 1, 2])] = [f"own{rnd.randrange(10**6)}"]
        docs.append((i, " ".join(copy)))
    sets = {i: shingles(t, 4) for i, t in docs}
    frame = spark.createDataFrame(docs, "doc_id long, text string")
    for percent in (55, 85):
        links = [(a, b) for a, b in itertools.combinations(sets, 2) if 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b])]
        root = smallest_reachable(sets, links)
        part = Workspace(spark, f"relatives-{percent}")
        assert {r["doc_id"]: r["component_id"] for r in similar_documents(frame, part, 4, percent).collect()} == root
    assert len(set(root.values())) > 1


def test_unequal_bits_never_exceed_differing_shingles():
    rnd = np.random.default_rng(5)
    for size in (1, 3, 40, 900):
        for changed in (0, 1, size // 3, size):
            a = np.unique(rnd.integers(0, 2**63, size, dtype=np.uint64))
            b = np.concatenate((a[changed:], np.unique(rnd.integers(0, 2**63, 2 * changed, dtype=np.uint64))))
            rows, sizes = np.repeat([0, 1], [len(a), len(b)]), np.array([len(a), len(b)])
            bits = parity_bits(rows, np.concatenate((a, b)), sizes).to_pylist()
            differing = len(set(a.tolist()) ^ set(b.tolist()))
            assert unequal_bits(*bits) <= differing
            assert (unequal_bits(*bits) > 0) or differing < 10


def test_similar_documents_of_an_empty_table(spark, work):
    assert similar_documents(spark.createDataFrame([], "doc_id long, text string"), work).count() == 0


def test_suffix_array_is_sorted_and_prefixes_are_exact():
    rng = np.random.default_rng(2)
    data = rng.integers(65, 68, 900).astype(np.uint8)
    data = np.concatenate((data, data[100:500], np.zeros(0, np.uint8)))
    order, new = suffix_array(data, 40)
    prefixes = common_prefixes(data, order, new, 40, stretch=9)
    text = data.tobytes()
    for (a, b), shared in zip(itertools.pairwise(order), prefixes[1:], strict=True):
        assert text[a : a + 40] <= text[b : b + 40]
        room = min(40, len(text) - max(a, b))
        exact = next((k for k in range(room) if text[a + k] != text[b + k]), room)
        assert shared == exact or exact == len(text) - max(a, b)


def test_repeated_passages_match_brute_force(spark, work, monkeypatch):
    monkeypatch.setattr(repeats, "SHARD_BYTES", 1 << 14)  # many shards, so that they have to be merged
    rnd = random.Random(3)
    words = ["alpha", "bé", "c", "delta", "ee"]
    some = lambda n: " ".join(rnd.choice(words) for _ in range(n))
    passages = [some(rnd.choice([40, 60, 200])) for _ in range(6)]
    docs = [(i, f"{some(rnd.randrange(50))} {rnd.choice(passages)[rnd.randrange(9):]} {some(rnd.randrange(50))}") for i in range(60)]
    docs += [(900, None), (901, ""), (902, "a" * 3000), (903, docs[5][1]), (904, "b" * 200), (905, "b" * 199)]
    bytes_of = {i: (t or "").encode() for i, t in docs}
    counts = Counter(t[i : i + 200] for t in bytes_of.values() for i in range(len(t) - 199))
    frame = spark.createDataFrame(docs, "doc_id long, text string")
    found = {r["doc_id"]: r for r in repeats.without_repeats(frame, work).collect()}
    assert len(found) == len(docs)
    for i, text in bytes_of.items():
        gone = np.zeros(len(text), bool)
        for at in range(len(text) - 199):
            if counts[text[at : at + 200]] > 1:
                gone[at : at + 200] = True
        assert bytes(found[i]["kept"]) == bytes(np.frombuffer(text, np.uint8)[~gone])
        assert found[i]["n_spans"] == int((np.diff(np.concatenate(([0], gone.astype(int)))) == 1).sum())


def test_similar_vectors_match_brute_force(spark, work):
    rng = np.random.default_rng(4)
    rows = []
    for _ in range(30):
        centre = rng.standard_normal(16)
        for _ in range(rng.integers(1, 6)):
            rows.append((len(rows), (centre + rng.standard_normal(16) * 0.15).tolist(), int(rng.integers(0, 2))))
    rows += [(500 + i, rows[0][1], rows[0][2]) for i in range(3)]
    rows += [(600, None, 1), (601, [0.0] * 16, 1), (602, [float("nan")] * 16, 1), (603, rows[0][1], None), (604, [], 1), (605, [None] * 16, 1)]
    sound = [r for r in rows if r[0] < 600]
    unit = np.array([r[1] for r in sound]) / np.linalg.norm([r[1] for r in sound], axis=1, keepdims=True)
    links = [(sound[i][0], sound[j][0]) for i, j in itertools.combinations(range(len(sound)), 2) if sound[i][2] == sound[j][2] and unit[i] @ unit[j] >= 0.93]
    root = smallest_reachable([r[0] for r in rows], links)
    degree = Counter(i for link in links for i in link)
    frame = spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int")
    found = {r["vec_id"]: (r["n_links"], r["component_id"], r["kept"]) for r in similar_vectors(frame, work).collect()}
    assert links
    assert found == {r[0]: (degree[r[0]], root[r[0]], root[r[0]] == r[0]) for r in rows}


def test_distant_relatives_of_a_large_group_match_brute_force(spark, work):
    rnd = random.Random(11)
    text = [f"w{i}" for i in range(150)]
    docs = []
    for i in range(260):
        copy = list(text)
        for _ in range(rnd.choice([0, 1, 1, 2, 3, 4, 6, 9])):
            copy[rnd.randrange(len(copy))] = f"x{rnd.randrange(40)}"
        docs.append((i, " ".join(copy)))
    docs += [(900, docs[7][1]), (900, docs[7][1])]
    sets = {i: shingles(t, 4) for i, t in docs}
    links = [(a, b) for a, b in itertools.combinations(sets, 2) if 100 * len(sets[a] & sets[b]) >= 85 * len(sets[a] | sets[b])]
    root = smallest_reachable(sets, links)
    found = similar_documents(spark.createDataFrame(docs, "doc_id long, text string"), work, 4, 85).collect()
    assert len(found) == len(docs)
    assert len(set(root.values())) > 20
    assert {r["doc_id"]: r["component_id"] for r in found} == root


def test_an_id_links_through_each_of_its_texts(spark, work):
    words = lambda start: [str(start + i) for i in range(200)]
    other = words(5000)
    docs = [(0, " ".join(words(0))), (5, " ".join(words(0))), (5, " ".join(other)), (9, " ".join(other[:-1] + ["x"])), (12, "alone here")]
    found = similar_documents(spark.createDataFrame(docs, "doc_id long, text string"), work).collect()
    assert {r["doc_id"]: r["component_id"] for r in found} == {0: 0, 5: 0, 9: 0, 12: 12} and len(found) == len(docs)
