"""What a step over packed blocks moves, and that it moves every weight."""

import numpy as np
from pyspark.sql import functions as F

from linkrank.operators.spread import Rule, advance, blocks_of, dealt_to_blocks, first_state, packed_links, page_weights
from linkrank.workspace import Workspace


def test_a_step_moves_blocks_and_not_pages(spark):
    work, n = Workspace(spark, "test"), 3000
    pages = work.parquet(spark.range(n, numPartitions=3).select(F.lit(0).alias("graph"), F.monotonically_increasing_id().alias("id"), F.lit(2).alias("npairs")), "pages")
    ids = sorted(r["id"] for r in pages.collect())
    links = [(0, ids[i], ids[j], 0.5) for i in range(n) for j in ((i * 7) % n, 5)]
    blocks = blocks_of(pages)
    packed = packed_links(pages, spark.createDataFrame(links, "graph int, src_id long, dst_id long, w double"), blocks, work, 1000)
    state = first_state(work, [(4, first, size, 1.0, 0.0) for _, _, first, size, _ in blocks])
    after = work.parquet(advance(state, packed, {4: Rule(0.15)}), "after")
    work.release_tables()
    assert after.count() == len(blocks) < 10
    expected = np.full(n, 0.15)
    place = {page: i for i, page in enumerate(ids)}
    for _, s, o, w in links:
        expected[place[o]] += 0.85 * w
    found = {r["id"]: r["r"] for r in page_weights(after).collect()}
    np.testing.assert_allclose([found[i] for i in ids], expected)


def test_blocks_do_not_multiply_with_partitions(spark):
    pages = spark.range(5000, numPartitions=40).select((F.col("id") % 2).cast("int").alias("graph"), F.col("id").cast("string").alias("page"))
    dealt = dealt_to_blocks(pages, pages).select("graph", F.monotonically_increasing_id().alias("id"), F.lit(1).alias("npairs"))
    blocks = blocks_of(Workspace(spark, "test").parquet(dealt, "pages"))
    assert len(blocks) == 8 and sum(b[3] for b in blocks) == 5000
