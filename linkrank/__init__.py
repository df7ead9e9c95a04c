"""Link analysis of RDF graphs on Spark.

The package loads N-Triples dumps and triple stores into DataFrames, selects a
link graph by predicate and ranks its pages with PageRank in two families:

* ``classic``: distinct links, every subject of the store is a page, rank held
  by pages without out-links is dropped;
* ``normalized``: repeated links count, only link endpoints are pages, and the
  ranks are rescaled to sum to the page count.

Each family runs for a fixed number of steps or to a tolerance.  All work is
expressed with DataFrame operators; the driver only steers the iteration loop
with a handful of scalars per step.
"""

from linkrank.operators.pagerank import RankRun, rank_runs
from linkrank.sources.ntriples import parse_ntriples, read_ntriples, write_ntriples

__all__ = ["RankRun", "rank_runs", "parse_ntriples", "read_ntriples", "write_ntriples"]
