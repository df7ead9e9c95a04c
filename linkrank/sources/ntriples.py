"""N-Triples lines in and out of DataFrames.

Parsing is one pass of a JVM regular expression per line.  A line is

* ``ignored`` when it is empty, all white space, or a comment;
* ``valid`` when it is subject, predicate, object and a final ``.`` (with
  optional white space between them and an optional trailing comment);
* ``malformed`` otherwise.

Terms keep their text exactly as written, delimiters included.  Nothing is
split on spaces or dots, so literals with spaces, IRIs ending in a dot and
blank nodes right before the final dot parse correctly.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from linkrank.functions.terms import IGNORED_LINE, TRIPLE_LINE

VALID, IGNORED, MALFORMED = "valid", "ignored", "malformed"

# A valid line never starts with NUL, so a NUL prefix marks the lines the
# pattern rewrote; subject and predicate never contain white space, so a
# space safely separates the three terms.
_MARK = "\u0000"
_PACKED = _MARK + "$1 $2 $3"


def classify_lines(lines: DataFrame, value: str = "value") -> DataFrame:
    """Add ``kind`` (valid, ignored or malformed) and the terms ``s``, ``p``, ``o``.

    The terms are null unless the line is valid.  The line pattern runs once
    per line: its rewrite of the line carries all three terms.
    """
    v = F.col(value)
    # Both patterns run inside one generator, which Catalyst neither pushes
    # filters below nor merges projections across, so each runs once per line
    # however often ``kind`` and the terms are used later.
    once = F.struct(
        F.regexp_replace(v, TRIPLE_LINE, _PACKED).alias("_packed"),
        v.rlike(IGNORED_LINE).alias("_ignored"),
    )
    staged = lines.select(*lines.columns, F.inline(F.array(once)))
    packed = F.col("_packed")
    matched = packed.startswith(_MARK) & ~v.startswith(_MARK)
    kind = F.when(F.col("_ignored"), F.lit(IGNORED)).when(matched, F.lit(VALID)).otherwise(F.lit(MALFORMED))
    body = F.substring(packed, 2, 1 << 30)
    s = F.substring_index(body, " ", 1)
    p = F.substring_index(F.substring_index(body, " ", 2), " ", -1)
    o = body.substr(F.length(s) + F.length(p) + F.lit(3), F.lit(1 << 30))
    valid = kind == VALID
    return staged.select(
        *lines.columns,
        kind.alias("kind"),
        F.when(valid, s).alias("s"),
        F.when(valid, p).alias("p"),
        F.when(valid, o).alias("o"),
    )


def parse_ntriples(lines: DataFrame, on_error: str = "fail", value: str = "value") -> DataFrame:
    """Parse N-Triples lines into ``s``, ``p``, ``o``, keeping the other columns.

    ``on_error='fail'`` fails the job at the first malformed line;
    ``on_error='skip'`` leaves malformed lines out.  Ignored lines give no row.
    """
    if on_error not in ("fail", "skip"):
        raise ValueError("on_error must be 'fail' or 'skip'")
    classified = classify_lines(lines, value)
    kind = F.col("kind")
    if on_error == "fail":
        keep = F.when(
            kind == MALFORMED,
            F.raise_error(F.concat(F.lit("malformed N-Triples line: "), F.substring(F.col(value), 1, 200))),
        ).otherwise(kind == VALID)
    else:
        keep = kind == VALID
    others = [c for c in lines.columns if c != value]
    return classified.where(keep).select(*others, "s", "p", "o")


def malformed_lines(lines: DataFrame, value: str = "value") -> DataFrame:
    """The lines that are neither valid triples nor blank or comment lines."""
    return classify_lines(lines, value).where(F.col("kind") == MALFORMED).select(*lines.columns)


def read_ntriples(spark: SparkSession, path: str, on_error: str = "fail") -> DataFrame:
    """Read a file or folder of N-Triples text as ``(s, p, o)``.

    Only LF ends a line, so a CR before it stays part of the line and is
    white space to the grammar.
    """
    lines = spark.read.option("lineSep", "\n").option("wholetext", "false").text(path)
    return parse_ntriples(lines, on_error=on_error).select("s", "p", "o")


def ntriples_text(triples: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """One N-Triples line ``s p o .`` per row, in column ``value``, after the ``keep`` columns."""
    return triples.select(*keep, F.concat_ws(" ", "s", "p", "o", F.lit(".")).alias("value"))


def write_ntriples(
    triples: DataFrame, path: str, mode: str = "errorifexists", partition_by: Sequence[str] = ()
) -> None:
    """Write ``(s, p, o)`` rows as UTF-8 N-Triples text files into folder ``path``.

    ``mode`` is Spark's save mode; the default refuses to touch an existing folder.
    With ``partition_by``, each value of those columns gets its own
    ``column=value`` sub-folder, all written by one job.
    """
    writer = ntriples_text(triples, partition_by).write.mode(mode).option("lineSep", "\n")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.text(path)
