"""Text helpers: CSV line splitting and path handling."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# One CSV cell with standard quoting, matched together with the comma before
# it: a quoted cell ("..." with "" as an escaped quote) that ends at a comma or
# the end of the line, or else any run of non-comma characters.  The line is
# matched with a comma put in front, so every match consumes a comma and no
# match is empty; an empty first cell is therefore kept.
# Possessive repeats never step back, so a cell of any length needs little stack.
CSV_CELL = r',("[^"]*+(?:""[^"]*+)*+"(?=,|$)|[^,]*)'


def strip_carriage_return(line: Column) -> Column:
    """Remove exactly one trailing carriage return, if present."""
    return F.when(line.endswith("\r"), line.substr(F.lit(1), F.length(line) - 1)).otherwise(line)


def _unquote(cell: Column) -> Column:
    quoted = cell.startswith('"') & cell.endswith('"') & (F.length(cell) >= 2)
    inner = cell.substr(F.lit(2), F.length(cell) - 2)
    return F.when(quoted, F.regexp_replace(inner, '""', '"')).otherwise(cell)


def split_csv_line(line: Column) -> Column:
    """Split one CSV line into its cells (array<string>), honouring quotes.

    An empty line is one empty cell.  Quoted cells lose their quotes and
    doubled quotes inside them become single quotes.  Lines without a quote,
    nearly all, are simply split at their commas.
    """
    cells = F.regexp_extract_all(F.concat(F.lit(","), line), F.lit(CSV_CELL), 1)
    return F.when(line.contains('"'), F.transform(cells, _unquote)).otherwise(F.split(line, ",", -1))


def first_csv_cell(line: Column) -> Column:
    """The first cell of a CSV line, without its quotes if it holds no comma."""
    cell = F.substring_index(line, ",", 1)
    return F.when(cell.startswith('"'), F.regexp_replace(cell, '^"(.*)"$', "$1")).otherwise(cell)


def base_name(path: Column) -> Column:
    """The part of a path after its last '/'."""
    return F.substring_index(path, "/", -1)
