"""tidemark: market time-series and news analytics as Spark DataFrame jobs.

The library works on a long ``(ticker, date)`` panel of daily price bars and
the sentiment that surrounds them.  Sources clean raw user files and vendor
payloads, operators derive indicators, sentiment features, labels and splits
per ticker, and plans chain them into the modeling table and the training and
evaluation jobs.  Every operator is ``DataFrame -> DataFrame`` and runs on any
number of tickers; only model parameters and small summaries reach the Spark
driver.
"""

__version__ = "0.1.0"
