"""Column expressions shared by the jobs (all JVM-side, codegen friendly)."""

from wxlake.functions.text import split_csv_line, strip_carriage_return, base_name
from wxlake.functions.times import (
    UTC_TIME_SHAPE,
    parse_utc_time,
    to_local_time,
    offset_minutes,
    days_between,
)
from wxlake.functions.numbers import (
    repair_decimal,
    parse_number,
    is_finite,
    round_half_up,
    shortest_double_text,
)

__all__ = [
    "split_csv_line",
    "strip_carriage_return",
    "base_name",
    "UTC_TIME_SHAPE",
    "parse_utc_time",
    "to_local_time",
    "offset_minutes",
    "days_between",
    "repair_decimal",
    "parse_number",
    "is_finite",
    "round_half_up",
    "shortest_double_text",
]
