"""Text renderings used by report headers.

``format_number`` rounds half to even, which is how the report rounds.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _c(col: Column | str) -> Column:
    return F.col(col) if isinstance(col, str) else col


def format_count(col: Column | str) -> Column:
    """``1234`` -> ``'1,234'``."""
    return F.format_number(_c(col).cast("double"), 0)


def format_money(col: Column | str, decimals: int = 0) -> Column:
    """``412089.6`` -> ``'$412,090'``; with ``decimals=2``, ``12.345`` -> ``'$12.34'``."""
    return F.concat(F.lit("$"), F.format_number(_c(col).cast("double"), decimals))


def format_millions(col: Column | str, decimals: int = 1) -> Column:
    """``1234500000`` -> ``'$1,234.5M'``."""
    return F.concat(F.lit("$"), F.format_number(_c(col).cast("double") / 1_000_000, decimals), F.lit("M"))


def format_percent(col: Column | str, decimals: int = 1) -> Column:
    """``12.34`` (already in percent) -> ``'12.3%'``."""
    return F.concat(F.format_number(_c(col).cast("double"), decimals), F.lit("%"))
