"""Outputs: single-file CSV reports, keyed cells and tables."""

from wxlake.sinks.reports import (
    path_exists,
    write_report,
    write_table,
    report_cells,
    write_cells,
)

__all__ = ["path_exists", "write_report", "write_table", "report_cells", "write_cells"]
