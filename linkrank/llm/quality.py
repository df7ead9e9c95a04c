"""Quality rules whose cutoffs carry a guarantee against rejecting good documents.

Each rule rejects documents whose score lies above a cutoff.  The cutoffs are not
guessed: labelled documents show, for every stratum, rule and candidate cutoff, how
many good documents it would reject, and only cutoffs whose exact binomial bound
keeps the true rate of such mistakes within the risk are allowed.  The error
probability is divided among all bounds that are looked at, so the guarantee holds
for all of them together.  Everything is DataFrame operations.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from linkrank.llm.text import SEPARATOR, SEPARATORS, WORD
from linkrank.workspace import Workspace

#: Rules by name: the share of a document, from 0 to 1, that speaks against it.
RULES = {
    "symbols": "n_symbols / greatest(word_chars, 1)",
    "repeated_lines": "n_dup_lines / greatest(n_lines, 1)",
    "repeated_words": "n_repeat_words / greatest(n_words, 1)",
}
#: Cutoffs that may be chosen: hundredths.
GRID = 100
COUNTS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_lines"]


def text_counts(docs: DataFrame) -> DataFrame:
    """Add the counts the rules are made of, all long, to documents with a ``text``.

    ``n_words``; ``word_chars``, code points in words; ``n_symbols``, characters of
    ``#*$%&|<>``; ``n_lines``, lines with a word, and ``n_dup_lines``, those equal to
    an earlier one, white space included; ``n_repeat_words``, words inside a run of three words that occurs
    twice or more in the text, found by 64-bit hashes.  A null text counts as empty,
    and every count of it is 0.
    """
    names = docs.columns
    whole = F.coalesce("text", F.lit(""))
    text = F.btrim(whole, F.lit(SEPARATORS))
    found = docs.select(
        *names,
        F.when(text == "", F.array().cast("array<string>")).otherwise(F.split(text, SEPARATOR, -1)).alias("__words"),
        F.filter(F.split(whole, "\n", -1), lambda line: line.rlike(WORD)).alias("__lines"),
        F.regexp_count(text, F.lit(r"[#*$%&|<>]")).alias("__symbols"),
    )
    found = found.withColumn(
        "__runs",
        F.expr(
            "transform(slice(__words, 1, greatest(size(__words) - 2, 0)),"
            " (w, i) -> xxhash64(w, __words[i + 1], __words[i + 2]))"
        ),
    )
    # Most texts repeat no run of words; only the others are sorted to find where they do.
    found = found.withColumn(
        "__sorted",
        F.expr(
            "if(size(array_distinct(__runs)) < size(__runs),"
            " sort_array(transform(__runs, (h, i) -> struct(h AS h, i AS i))), NULL)"
        ),
    )
    repeats = F.expr(
        "sort_array(transform(filter(__sorted, (r, k) ->"
        " (k > 0 AND r.h = __sorted[greatest(k - 1, 0)].h)"
        " OR (k + 1 < size(__sorted) AND r.h = __sorted[least(k + 1, size(__sorted) - 1)].h)), r -> r.i))"
    )
    covered = F.expr(
        "aggregate(__repeats, struct(0L AS total, -3 AS last),"
        " (s, i) -> struct(s.total + least(3, i - s.last) AS total, i AS last), s -> s.total)"
    )
    return found.withColumn("__repeats", repeats).select(
        *names,
        F.size("__words").cast("long").alias("n_words"),
        F.length(F.array_join("__words", "")).cast("long").alias("word_chars"),
        F.col("__symbols").cast("long").alias("n_symbols"),
        (F.size("__lines") - F.size(F.array_distinct("__lines"))).cast("long").alias("n_dup_lines"),
        F.coalesce(covered, F.lit(0)).cast("long").alias("n_repeat_words"),
        F.size("__lines").cast("long").alias("n_lines"),
    )


def _at_most(successes: Column, trials: Column, rate: Column) -> Column:
    """Probability of at most so many successes in independent trials: the exact binomial sum.

    Each term's logarithm follows from the one before it.
    """
    spec = F.struct(successes.alias("k"), trials.alias("n"), rate.alias("p"))
    more = lambda s, i: F.log((s["n"] - i) / (i + 1)) + F.log(s["p"] / (1 - s["p"]))
    return F.transform(
        F.array(spec),
        lambda s: F.aggregate(
            F.sequence(F.lit(0), s["k"].cast("int")),
            F.struct((s["n"] * F.log(1 - s["p"])).alias("term"), F.lit(0.0).alias("total")),
            lambda acc, i: F.struct(
                (acc["term"] + more(s, i)).alias("term"),
                (acc["total"] + F.exp(acc["term"])).alias("total"),
            ),
            lambda acc: acc["total"],
        ),
    )[0]


def certified_cutoffs(
    scored: DataFrame, rules: list[str], risk: float = 0.05, error: float = 0.05, caution: float = 5.0
) -> DataFrame:
    """The best cutoff per ``stratum`` and ``rule`` among those that provably reject few good documents.

    ``scored`` holds labelled documents: ``stratum``, ``good`` (boolean) and one score
    from 0 to 1 per rule.  With probability 1 - ``error``, all returned cutoffs
    *together* reject at most the share ``risk`` of each stratum's good documents.

    Cutoffs lie on a fixed grid.  A lower one never rejects fewer, so testing them
    from the top down needs no correction among themselves; the error is divided
    among strata and rules, and the risk among rules.  Of the certified cutoffs, the
    one with the largest share of bad documents rejected, less ``caution`` times the
    share of good ones, is taken, in the middle of those that do equally well.  A
    stratum with too few good documents to prove anything gets no row, so nothing of
    it is rejected.
    """
    share = risk / len(rules)
    steps = scored.select(
        "stratum", "good", F.explode(F.array(*[F.struct(F.lit(r).alias("rule"), F.ceil(F.col(r) * GRID).alias("step")) for r in rules])).alias("s")
    )
    seen = steps.groupBy("stratum", "s.rule", "s.step").agg(
        F.count_if("good").alias("good"), F.count_if(~F.col("good")).alias("bad")
    )
    totals = seen.groupBy("stratum", "rule").agg(F.sum("good").alias("n_good"), F.sum("bad").alias("n_bad"))
    grid = totals.withColumn("cutoff", F.explode(F.sequence(F.lit(0), F.lit(GRID))))
    above = F.col("step") > F.col("cutoff")
    offered = grid.join(seen, ["stratum", "rule"]).groupBy("stratum", "rule", "cutoff", "n_good", "n_bad").agg(
        F.sum(F.when(above, F.col("good")).otherwise(0)).alias("good"), F.sum(F.when(above, F.col("bad")).otherwise(0)).alias("bad")
    )
    tests = scored.agg(F.count_distinct("stratum") * len(rules)).scalar()
    certified = offered.where(F.col("good") <= F.col("n_good") * share).where(
        _at_most(F.col("good"), F.col("n_good"), F.lit(share)) <= F.lit(error) / tests
    )
    gain = F.col("bad") / F.greatest("n_bad", F.lit(1)) - caution * F.col("good") / F.col("n_good")
    return (
        certified.groupBy("stratum", "rule", gain.alias("gain")).agg(F.avg(F.col("cutoff") / GRID).alias("cutoff"))
        .groupBy("stratum", "rule").agg(F.max_by("cutoff", "gain").alias("cutoff"))
    )


def judge_quality(
    docs: DataFrame,
    labels: DataFrame,
    work: Workspace,
    stratum: str = "lang",
    risk: float = 0.05,
    error: float = 0.05,
) -> DataFrame:
    """Judge every document: its counts, ``base_failed`` and ``kept``, one row per row.

    ``docs`` has ``doc_id``, ``text`` and the stratum column; ``labels`` has ``doc_id``
    and ``quality`` (1: good).  ``base_failed`` marks texts under 50 words and texts of
    which more than half the words are repeated runs.  Others are kept unless a
    certified cutoff of their stratum rejects them.  Null strata form one stratum.
    Labels that are null, or of documents that are not there, count for nothing; a
    document labelled more than once counts as good if any label says so.
    """
    counts = work.parquet(
        text_counts(docs.select("doc_id", F.coalesce(F.col(stratum).cast("string"), F.lit("")).alias("stratum"), "text"))
        .drop("text")
        .withColumn("base_failed", F.expr("n_words < 50 OR 100 * n_repeat_words > 50 * n_words"))
        .select("*", *[F.expr(rule).alias(name) for name, rule in RULES.items()]),
        "counts",
    )
    marks = labels.where("quality IS NOT NULL").groupBy("doc_id").agg((F.max("quality") == 1).alias("good"))
    cutoffs = certified_cutoffs(
        counts.where("NOT base_failed").join(marks, "doc_id"), list(RULES), risk=risk, error=error
    )
    limits = cutoffs.groupBy("stratum").agg(*[F.max(F.when(F.col("rule") == r, F.col("cutoff"))).alias(f"__{r}") for r in RULES])
    breaks = F.lit(False)
    for name in RULES:
        breaks = breaks | F.coalesce(F.col(name) > F.col(f"__{name}"), F.lit(False))
    return counts.join(limits, "stratum", "left").select(
        "doc_id", *COUNTS, "base_failed", (~F.col("base_failed") & ~breaks).alias("kept")
    )
