"""Incremental processing of arriving feed files with Structured Streaming."""

from wxlake.streaming.landing import (
    LINE_SCHEMA,
    FeedStreamPaths,
    land_batch,
    line_drop_stream,
    raw_csv_stream,
    run_feed_stream,
)
from wxlake.streaming.incremental import (
    incremental_clean_readings_to,
    incremental_clear_days_to,
    incremental_monthly_stats_to,
    land_feed_files_to,
)

__all__ = [
    "LINE_SCHEMA",
    "FeedStreamPaths",
    "land_batch",
    "line_drop_stream",
    "raw_csv_stream",
    "run_feed_stream",
    "land_feed_files_to",
    "incremental_clean_readings_to",
    "incremental_monthly_stats_to",
    "incremental_clear_days_to",
]
