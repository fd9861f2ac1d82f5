"""wxlake: hourly weather analytics on Spark DataFrames.

Raw deliveries arrive as text lines of wide CSV files (one metric, one group of
cities, one month per file).  The library lands them, reshapes them into long
readings, cleans and localizes them with a city dimension built by offline
geocoding, and computes the clear-sky, monthly-statistics and seasonal-swing
reports plus a set of data-quality and climate analyses.

Every job is a composition of DataFrame operations, so Catalyst plans it and
the work runs in the JVM; no rows pass through Python.
"""

__all__ = ["functions", "sources", "operators", "plans", "sinks", "streaming"]
