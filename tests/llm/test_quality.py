"""Counts behind the quality rules."""

from linkrank.llm.quality import text_counts


def test_lines_are_compared_with_their_white_space(spark):
    rows = [(0, "a\r\nb\r\na\r\n"), (1, " x\nx"), (2, "x\nx "), (3, "\n x\n x\n\n"), (4, " \n \n")]
    found = {r["doc_id"]: (r["n_lines"], r["n_dup_lines"]) for r in text_counts(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert found == {0: (3, 1), 1: (2, 0), 2: (2, 0), 3: (2, 1), 4: (0, 0)}
