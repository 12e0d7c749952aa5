"""shopsight: shopper-behaviour and supply-chain analytics on Spark DataFrames.

The package turns raw survey exports, cart-event messages and supply-chain
extracts into typed tables, metrics and shopper segments.  Every transform is a
plain function over DataFrames or Columns, so the same code runs in batch jobs,
in Structured Streaming queries and in tests.

Layout:

* ``functions`` - Column expressions: lenient number/date reading, JSON event
  parsing, scores, flags and label canonicalisation.
* ``sources``   - reading the raw tables, publishing files and serving tables.
* ``operators`` - reusable DataFrame operators (shares, top-n, latest rows per
  key, approximate quantiles, k-means helpers).
* ``plans``     - the batch jobs: curation, reports, recommendation metrics,
  cart-abandonment counts and segmentation.
* ``streaming`` - the Structured Streaming jobs.
"""

__all__ = ["functions", "sources", "operators", "plans", "streaming"]
