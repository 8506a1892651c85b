"""Label normalisation shared by the batch and speed layers."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def normalize_label(col: Column | str) -> Column:
    """Trim U+0020 spaces, lower-case, then upper-case the first letter of each space-separated word.

    Only the ASCII space trims or separates words, so a no-break space or a hyphen stays inside a
    word: ``'  cITY center '`` gives ``'City Center'`` and ``'center-east'`` gives ``'Center-east'``.
    """
    return F.initcap(F.lower(F.trim(F.col(col) if isinstance(col, str) else col)))
