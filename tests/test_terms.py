"""Canonical spelling of terms, over made-up ones."""

from pyspark.sql import functions as F

from linkrank.functions.terms import normalize_term

XSD = "http://www.w3.org/2001/XMLSchema#"


def test_terms_get_one_spelling(spark):
    terms = {
        r"<http://x/café>": "<http://x/café>",
        r'"😀 \U0001F600"': '"😀 😀"',
        r'"\uD83D alone, \UFFFFFFFF and \U0000D83D"': r'"\uD83D alone, \UFFFFFFFF and \U0000D83D"',
        r'"a\\u00E9 \"q\" \n"': r'"a\\u00E9 \"q\" \n"',
        '"x"@en-GB': '"x"@en-gb',
        f'"x"^^<{XSD}string>': '"x"',
        f'"1"^^<{XSD}integer>': f'"1"^^<{XSD}integer>',
        "_:b1": "_:s66x" + "b1",
        "<http://x/%27A>": "<http://x/%27A>",
    }
    frame = spark.createDataFrame([(t,) for t in terms], "t string")
    found = {r["t"]: r["n"] for r in frame.select("t", normalize_term(F.col("t"), F.lit("f")).alias("n")).collect()}
    assert found == terms
