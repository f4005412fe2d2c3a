"""pricepool: market time-series jobs on Spark.

Cleans trade, FX-rate and market-indicator data, resamples it, pools trades
from many venues and currencies into one USD price per minute or hour, joins
that price to market indicators, trains regressors on the result, and reads
landed market-feed messages as streams.  Every job is a function from
DataFrames to a DataFrame, so Catalyst plans the whole pipeline.
"""

__version__ = "0.1.0"
