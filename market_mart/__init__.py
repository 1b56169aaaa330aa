"""market_mart: a Spark-native warehouse for hourly crypto price bars and a daily sentiment index.

The package turns landed raw data (hourly bars of many runs, raw price and sentiment
responses, the asset list and the run log) into a validated star schema, technical
indicators, stored summaries, cube and profiling reports and two model columns.
Every operator is a function from DataFrames to a DataFrame; the job modules in
``market_mart.plans`` compose them and own all writes.
"""

__all__ = ["session"]
