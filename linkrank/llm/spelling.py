"""Groups the spelling variants of words: those one letter away from a far more common word.

Of two words one error apart, either the first or the second half is the same.  Every
word is therefore dealt by its beginning and by its end, and words that share one of them
meet in a full-text index, which is searched for the shared half exactly and across the
other half with one error.  Words dealt by their beginning are read backwards there.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from linkrank.llm.fm_index import one_error_away
from linkrank.workspace import Workspace

RUN = r"[A-Za-zÀ-ÿ]+"
UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
#: Letters that one index should hold, and those it is searched for.
INDEX_LETTERS = 400_000


def letter_runs(docs: DataFrame, *keep: str) -> DataFrame:
    """Every longest run of Latin letters in ``text`` as a row of ``word``, only A-Z lower-cased, beside the ``keep`` columns."""
    run = F.col("run")
    plain = F.when(F.lower(run) == run, run).otherwise(F.translate(run, UPPER, UPPER.lower()))
    return docs.select(*keep, F.explode(F.regexp_extract_all("text", F.lit(RUN), 0)).alias("run")).select(*keep, plain.alias("word"))


def _halves(word: Column) -> Column:
    """Lengths of the half that a word shares with a longer or equally long, and with a shorter one."""
    size = F.length(word)
    return F.array_distinct(F.array(F.floor(size / 2), F.floor((size - 1) / 2)).cast("array<int>"))


def _variants_in(rows: pd.DataFrame) -> pd.DataFrame:
    """For each searched word of one index, how many indexed words are near, and the most common of them.

    A pair shares a half as long as half its shorter word.  Where both the beginnings and
    the ends are equal, it counts for the beginnings.
    """
    parts = []
    for at_end, side in rows.groupby("at_end"):
        turned = (lambda w: w) if at_end else (lambda w: w[::-1])
        indexed = side[side["indexed"]].drop_duplicates("word").sort_values(["n", "word"], ascending=[False, True])
        searched = side[side["searched"]]
        words, others = searched["word"].to_numpy(), indexed["word"].to_numpy()
        half = searched["half"].to_numpy()
        asked, near = one_error_away([turned(w) for w in others], [turned(w) for w in words], half)
        own = np.array([len(w) for w in words], np.int64)[asked], np.array([len(w) for w in others], np.int64)[near]
        right = np.minimum(*own) // 2 == half[asked]
        if at_end:
            right &= np.array([words[a][: half[a]] != others[b][: half[a]] for a, b in zip(asked, near)], bool)
        asked, near = asked[right], near[right]
        best = np.full(len(words), len(others))
        np.minimum.at(best, asked, near)
        found = np.flatnonzero(best < len(others))
        parts.append(
            pd.DataFrame(
                {
                    "word": words[found],
                    "n_near": np.bincount(asked, minlength=len(words))[found],
                    "form": others[best[found]],
                    "form_n": indexed["n"].to_numpy()[best[found]],
                }
            )
        )
    return pd.concat(parts)


def near_words(vocabulary: DataFrame, index_letters: int = INDEX_LETTERS) -> DataFrame:
    """``word``, ``n_near``, ``form`` and ``form_n`` for each word that others are one letter away from.

    ``vocabulary`` is a written table of distinct words of two or more Latin letters, with
    counts ``n``.  ``form`` is the near word of largest ``n``, the first in code-point order
    among several.  Where very many words share a half, each part of them is indexed on its
    own and searched for every part, so an index stays within bounds.
    """
    keys = vocabulary.select("word", "n", F.explode(_halves(F.col("word"))).alias("half")).select(
        "*", F.explode(F.array(F.lit(False), F.lit(True))).alias("at_end")
    )
    letters = keys.agg(F.sum(F.length("word"))).first()[0] or 0
    shared = F.when(F.col("at_end"), F.expr("right(word, half)")).otherwise(F.expr("left(word, half)"))
    keys = keys.withColumn("bucket", F.pmod(F.xxhash64("at_end", "half", shared), F.lit(-(-letters // index_letters) or 1)))
    large = keys.groupBy("bucket").agg(F.ceil(F.sum(F.length("word")) / (2 * index_letters)).alias("parts")).where("parts > 1")
    own, other = F.pmod(F.xxhash64("word"), F.col("parts")), F.explode(F.sequence(F.lit(0).cast("long"), F.col("parts") - 1)).alias("other")
    keys = keys.join(large, "bucket", "left").withColumn("parts", F.coalesce("parts", F.lit(1).cast("long"))).select("*", own.alias("own"), other)
    cell = lambda index, search, indexed, searched: F.struct(
        F.col(index).alias("index"), F.col(search).alias("search"), F.lit(indexed).alias("indexed"), searched.alias("searched")
    )
    same = F.col("own") == F.col("other")
    cells = F.when(same, F.array(cell("own", "own", True, F.lit(True)))).otherwise(
        F.array(cell("own", "other", True, F.lit(False)), cell("other", "own", False, F.lit(True)))
    )
    return (
        keys.select("bucket", "word", "n", "half", "at_end", F.inline(cells))
        .groupBy("bucket", "index", "search")
        .applyInPandas(_variants_in, "word string, n_near long, form string, form_n long")
        .groupBy("word")
        .agg(F.sum("n_near").alias("n_near"), F.min(F.struct((-F.col("form_n")).alias("n"), "form")).alias("best"))
        .select("word", "n_near", "best.form", (-F.col("best.n")).alias("form_n"))
    )


def spelling_variants(words: DataFrame, work: Workspace, shortest: int = 5, least: int = 3, lead: int = 2, index_letters: int = INDEX_LETTERS) -> DataFrame:
    """Every distinct word with the more common word it is taken to be a variant of.

    ``words`` has one row for each occurrence of a ``word`` of Latin letters.  Those with
    fewer than ``shortest`` letters or ``least`` occurrences, and nulls, are left out.  A
    word's ``form`` is its near word, one letter inserted, deleted or replaced, of largest
    count (the first in code-point order among several), if that occurs at least ``lead``
    times as often (2 or more); else null.  ``root`` follows forms to the last.  Returns
    ``word``, ``form``, ``root``, ``n``, ``n_near`` (how many words are near) and ``form_n``.
    """
    counted = words.where(F.length("word") >= shortest).groupBy("word").agg(F.count(F.lit(1)).alias("n"))
    vocabulary = work.parquet(counted.where(F.col("n") >= least), "vocabulary")
    near = vocabulary.join(near_words(vocabulary, index_letters), "word", "left")
    leads = F.col("form_n") >= lead * F.col("n")
    forms = work.parquet(
        near.select(
            "word", F.when(leads, F.col("form")).alias("form"), "n", F.coalesce("n_near", F.lit(0)).alias("n_near"), F.when(leads, F.col("form_n")).alias("form_n")
        ),
        "forms",
    )
    roots = _roots(forms.where("form IS NOT NULL").select("word", F.col("form").alias("root")), work)
    return forms.join(roots, "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")


def _roots(links: DataFrame, work: Workspace) -> DataFrame:
    """The end of each word's chain of forms; every round doubles how far a word has looked.

    Counts at least double along a chain, so it is short and never closes.
    """
    step = 0
    while True:
        ahead = links.select(F.col("word").alias("root"), F.col("root").alias("next"))
        links = work.parquet(
            links.join(ahead, "root", "left").select("word", F.coalesce("next", "root").alias("root"), F.col("next").isNotNull().alias("moved")), f"roots-{step}"
        )
        if links.where("moved").isEmpty():
            return links.select("word", "root")
        step += 1
