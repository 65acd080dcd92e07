"""bazaar: marketplace analytics on Apache Spark.

Batch reports, ingestion jobs and streaming jobs over an online marketplace's
tables (accounts, catalog, purchases, client events, reviews, product vectors)
and over a classic order/line star schema.  Every job is a declarative
DataFrame plan so that Catalyst prunes columns, pushes filters into the
Parquet scan and picks join strategies from runtime statistics.

Layout:
    sources    declared schemas, table loading, file export/import
    functions  column expressions (text, time, money, JSON, vectors)
    operators  reusable multi-step operators (dedup, ordered scans,
               temporal joins, top-k, subtotals, sketches)
    plans      the named reports and jobs, one function per report
    streaming  Structured Streaming jobs over the client event feed
"""

import sys

from pyspark import cloudpickle

# Python functions of this package that run on executors (pandas UDFs and
# stateful stream functions) are shipped by value, so executors need not have
# the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

from bazaar.session import build_session, work_dir

__all__ = ["build_session", "work_dir"]
