"""Equity screening and ranking on Spark.

The package turns landed market data (daily bars, vendor attribute snapshots,
benchmark index bars, a symbol list) into valuation ratios, rolling features, a
ticker-by-period panel, per-period winners chosen by optimised multi-factor
scores, a random-forest forecast of future winners and recommendations of stocks
that resemble frequent winners.

Layout:

* ``sources``    readers and writers of the landed tables and stored datasets
* ``functions``  column expressions shared by the operators
* ``operators``  DataFrame -> DataFrame building blocks
* ``plans``      whole jobs that read a folder of tables and chain operators
* ``streaming``  Structured Streaming versions of the ingestion jobs

These results are not a backtest: the latest fundamentals are copied onto past
dates, revenue slopes and medians see the whole history, and the forecaster's
train-test split mixes periods.
"""

__all__ = ["config"]
