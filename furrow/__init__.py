"""furrow: exploratory analysis of large tables on Spark.

Composable ``DataFrame -> DataFrame`` operators (loading, cleaning, summaries,
rankings, text, profiling, data quality, sketches, similarity and learning),
two analysis suites built on them (an online-course catalogue and regional crop
production), a listing re-scrape suite, and Structured Streaming jobs that keep
those results current as data arrives.

Every operator is lazy: it builds a plan and runs no action, so Catalyst can
prune columns, push filters into the scan and combine aggregates map-side.
"""

__version__ = "0.1.0"
