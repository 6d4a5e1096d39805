"""barwise: equity factor research and overlapping-slice long/short books on Spark.

The library turns landed daily price bars into a clean `(ticker, date)` price table, computes 58
time-series and cross-sectional factors, prepares them for modelling, fits penalised linear
forecasts from distributed moment matrices, and runs an overlapping-slice long/short book over
a history or incrementally as new sessions arrive.  Every operator takes and returns Spark
DataFrames; nothing that grows with the data passes through the driver.
"""

__all__ = ["schema"]
