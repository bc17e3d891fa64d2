"""casetally: support-ticket analytics on Spark.

The package turns raw report exports of service timecards ("SVCs") and support
cases into the team metrics a support organisation reviews: SVCs per 100 cases
by team and month, team scorecards, workload shares, top-N lists that keep ties,
month pivots and data-quality reports.  Every operator is a function over Spark
DataFrames built from Spark's own column expressions, so the same code runs on a
laptop and on a cluster.
"""

__version__ = "0.1.0"
