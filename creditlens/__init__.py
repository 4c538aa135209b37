"""creditlens: credit-risk analytics for consumer-loan portfolios on Apache Spark.

The package turns a lender's raw loan export (and its servicing status feed) into
typed tables and risk reports.  Every job is a DataFrame-to-DataFrame function built
from Spark built-ins, so Catalyst prunes columns, pushes filters into the Parquet scan
and aggregates map-side before any shuffle.

Layout:

* ``functions``  column expressions: text parsing, business rules, exact decimal rounding
* ``sources``    loan tables, CSV delivery files, owned output folders
* ``operators``  reusable building blocks: segment summaries, rank/top-k, trends, dedup
* ``plans``      the user-level jobs (cleaning, reports, audits, feed analytics, runs)
* ``streaming``  Structured Streaming versions of the ingest and feed jobs
"""

__version__ = "0.1.0"
