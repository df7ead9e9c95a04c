"""The N-Triples line grammar, writing and reading back, and the batch and streaming ingest."""

import pytest
from linkrank.sources.ntriples import classify_lines, parse_ntriples, read_ntriples, write_ntriples

# Made-up lines for the test, covering odd spellings of valid and broken triples.
LINES = [
    ('<http://a/s> <http://a/p> <http://a/o> .', "valid", ("<http://a/s>", "<http://a/p>", "<http://a/o>")),
    ('<s> <p> "two words" .', "valid", ("<s>", "<p>", '"two words"')),
    ('<s> <p> "quote \\" and dot ." .', "valid", ("<s>", "<p>", '"quote \\" and dot ."')),
    ('<s> <p> "hi"@en-GB .', "valid", ("<s>", "<p>", '"hi"@en-GB')),
    ('<s> <p> "1.5"^^<http://www.w3.org/2001/XMLSchema#double> .', "valid",
     ("<s>", "<p>", '"1.5"^^<http://www.w3.org/2001/XMLSchema#double>')),
    ('_:b1 <p> _:b2.', "valid", ("_:b1", "<p>", "_:b2")),
    ('\t<s>\t<p>\t<http://a/end.> . # trailing comment', "valid", ("<s>", "<p>", "<http://a/end.>")),
    ('<s> <p> <o> .\r', "valid", ("<s>", "<p>", "<o>")),
    ("", "ignored", None),
    ("   ", "ignored", None),
    ("# a comment", "ignored", None),
    ("<s> <p> <o>", "malformed", None),
    ('"lit" <p> <o> .', "malformed", None),
    ("<s> _:p <o> .", "malformed", None),
    ('<s> <p> "open .', "malformed", None),
    ("<s> <p> <o> . extra", "malformed", None),
    ("<s> <p> <o> <x> .", "malformed", None),
]


def test_line_kinds_and_terms(spark):
    df = spark.createDataFrame([(i, v) for i, (v, _, _) in enumerate(LINES)], "line_no int, value string")
    got = {r.line_no: r for r in classify_lines(df).collect()}
    for i, (_, kind, terms) in enumerate(LINES):
        assert got[i].kind == kind, LINES[i][0]
        if terms:
            assert (got[i].s, got[i].p, got[i].o) == terms


def test_write_and_read_back(spark, scratch):
    df = spark.createDataFrame([(v,) for v, k, _ in LINES if k == "valid"], "value string")
    triples = parse_ntriples(df)
    write_ntriples(triples, f"{scratch}/out")
    back = read_ntriples(spark, f"{scratch}/out")
    assert sorted(back.collect()) == sorted(triples.collect())


def _deliveries(spark):
    # Made-up deliveries: path a twice (the later one must be skipped), a
    # broken line, a comment line and a late file that arrives last.
    files = spark.createDataFrame(
        [(1, "a.nt", "d1", 10), (2, "b.nt", "d2", 20), (3, "a.nt", "d1", 30), (4, "c.nt", "d1", 40)],
        "file_id bigint, path string, dataset string, arrived_at bigint",
    )
    lines = spark.createDataFrame(
        [
            (1, 1, "<x> <p> <y> ."),
            (1, 2, "# comment"),
            (1, 3, "<x> <p> <z> ."),
            (2, 1, "<y> <p> <x> ."),
            (2, 2, "<y> <p> broken"),
            (3, 1, "<x> <p> <w> ."),
            (4, 1, "<w> <p> <x> ."),
        ],
        "file_id bigint, line_no bigint, value string",
    )
    return files, lines
