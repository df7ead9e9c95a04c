"""Following redirects between pages to the page they end at."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linkrank.workspace import Workspace


def resolve_redirects(redirects: DataFrame, work: Workspace) -> DataFrame:
    """``(page, final)`` for every page that redirects.

    ``redirects`` has ``page`` and ``target``; of several targets only the smallest in
    code-point order counts.  ``final`` is where the chain ends, or, if it runs into a
    cycle, the cycle's smallest page.

    Every round doubles how far each page has looked, and remembers the smallest page on
    the way, so chains of a million redirects take 20 rounds.  Each is written to the
    shared folder.
    """
    first = redirects.groupBy("page").agg(F.min("target").alias("to"))
    links, reach, step = work.parquet(first.select("page", "to", F.col("to").alias("least")), "redirects-0"), 1, 0
    while True:
        ahead = links.select(F.col("page").alias("to"), F.col("to").alias("next"), F.col("least").alias("next_least"))
        met = links.join(ahead, "to", "left")
        step, reach = step + 1, 2 * reach
        links = work.parquet(
            met.select(
                "page",
                F.coalesce("next", "to").alias("to"),
                F.least("least", "next_least").alias("least"),  # skips nulls
                F.col("next").isNotNull().alias("open"),
            ),
            f"redirects-{step}",
        )
        open_pages = links.where("open").count()
        # Beyond twice their number, all open pages have gone around a cycle and seen the whole of it.
        if reach >= 2 * open_pages:
            break
    cycles = links.where("open").select(F.col("page").alias("to"), F.col("least").alias("smallest"))
    return links.join(cycles, "to", "left").select("page", F.coalesce("smallest", "to").alias("final"))
