"""Spelling variants against a comparison of all pairs of words."""

import random
from collections import Counter

import numpy as np
import pytest

from linkrank.llm.fm_index import one_error_away
from linkrank.llm.spelling import letter_runs, spelling_variants


def _near(a: str, b: str) -> bool:
    if len(a) > len(b):
        a, b = b, a
    i = next((i for i, c in enumerate(a) if c != b[i]), len(a))
    return a != b and (a[i + 1 :] == b[i + 1 :] if len(a) == len(b) else a[i:] == b[i + 1 :])


def test_search_finds_each_word_one_error_away_once():
    rnd = random.Random(1)
    for _ in range(60):
        some = lambda letters: ["".join(rnd.choice(letters[: rnd.randint(1, 4)]) for _ in range(rnd.randint(1, 7))) for _ in range(rnd.randint(0, 40))]
        words, searched = list(set(some("abéx"))), some("abéz")
        exact = np.array([rnd.randint(0, len(w)) for w in searched], np.int64)
        found = sorted(zip(*(side.tolist() for side in one_error_away(words, searched, exact))))
        tail = lambda w, k: (w[: len(w) - k], w[len(w) - k :])
        expected = [
            (i, j) for i, a in enumerate(searched) for j, b in enumerate(words)
            if len(b) >= exact[i] and tail(a, exact[i])[1] == tail(b, exact[i])[1] and _near(tail(a, exact[i])[0], tail(b, exact[i])[0])
        ]
        assert found == sorted(expected)


@pytest.mark.parametrize("index_letters", [400_000, 300])
def test_variants_equal_all_pairs(spark, work, index_letters):
    """Made-up words of few letters, so that many are near each other; small indexes make parts of a half meet in turn."""
    rnd = random.Random(2)
    pool = list({"".join(rnd.choice("abÉé") for _ in range(rnd.randint(2, 8))) for _ in range(400)}) + ["x" * 3000, "x" * 3001]
    occurrences = [w for w in pool for _ in range(int(rnd.paretovariate(0.7)) % 200)] + ["x" * 3000] * 3 + ["x" * 3001] * 9
    counts = {w: n for w, n in Counter(occurrences).items() if len(w) >= 5 and n >= 3}
    best = {}
    for w, n in counts.items():
        near = sorted((-counts[v], v) for v in counts if _near(w, v))
        best[w] = (near[0][1] if near and -near[0][0] >= 2 * n else None, len(near))

    def root(w):
        return root(best[w][0]) if best[w][0] else w

    found = spelling_variants(spark.createDataFrame([(w,) for w in occurrences + [None]], "word string"), work, index_letters=index_letters).collect()
    assert {r["word"]: (r["form"], r["n_near"], r["root"], r["n"], r["form_n"]) for r in found} == {
        w: (form, n_near, root(w), counts[w], counts.get(form)) for w, (form, n_near) in best.items()
    }
    assert len(found) == len(counts)


def test_letter_runs_and_an_empty_table(spark, work):
    docs = spark.createDataFrame([(1, "Été ÀB_cd-E1fĀg"), (2, None), (3, "")], "doc_id long, text string")
    assert [tuple(r) for r in letter_runs(docs, "doc_id").collect()] == [(1, w) for w in ("Été", "Àb", "cd", "e", "f", "g")]
    assert spelling_variants(letter_runs(docs.where("false")), work).collect() == []
