"""Spark-native analytics for asset-finance loan and lease portfolios.

Sub-packages:

* ``functions`` - column expressions (missing tokens, money, dates, balances, pricing).
* ``operators`` - DataFrame-to-DataFrame transforms: cleaning, scoring, payment analytics.
* ``sources``   - readers and writers: export files, key-range table extraction, CSV sinks.
* ``plans``     - named queries over a folder of tables, each beside SQL stating its result.
* ``streaming`` - Structured Streaming versions of the cleaning, scoring and payment jobs.
"""

__version__ = "0.1.0"
