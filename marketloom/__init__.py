"""marketloom: a market and macro-economic warehouse built on Spark DataFrames.

Landed vendor feeds (daily price frames, JSON price payloads, JSON macro
payloads) are replayed into raw tables, staged, conformed into two star
schemas, checked, turned into monthly forecasting features, and used to
train and compare ridge and neural-network forecasts.  Every step is a
DataFrame function, so work is partitioned by entity (symbol, series)
and scales with the number of instruments and the length of history.
"""

__version__ = "0.1.0"
