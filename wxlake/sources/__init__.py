"""Inputs: the landed tables, the feed-file catalog and raw CSV files."""

from wxlake.sources.tables import WeatherTables
from wxlake.sources.feeds import (
    FEED_METRICS,
    NUMERIC_METRICS,
    feed_files,
    landed_data_files,
    landed_headers,
    landed_data_lines,
)
from wxlake.sources.csv_files import read_city_csv, read_wide_csv

__all__ = [
    "WeatherTables",
    "FEED_METRICS",
    "NUMERIC_METRICS",
    "feed_files",
    "landed_data_files",
    "landed_headers",
    "landed_data_lines",
    "read_city_csv",
    "read_wide_csv",
]
