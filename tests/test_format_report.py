"""Report formatting: renderers, labels and untouched columns."""

from __future__ import annotations

import pytest

from estatelake.functions.formatting import format_count, format_millions, format_money, format_percent
from estatelake.operators.reports import format_report


def test_renders_relabels_and_passes_through(spark):
    df = spark.createDataFrame([("north", 1234, 412089.6, 1234500000.0, 12.35, 0.125),
                                ("south", 0, None, 0.0, 0.0, 2.5)],
                               "area STRING, listings BIGINT, avg_price DOUBLE, total DOUBLE, share DOUBLE, fee DOUBLE")
    out = format_report(df, {"listings": ("Listings", format_count), "avg_price": format_money,
                             "total": ("Total value", format_millions), "share": format_percent,
                             "fee": ("Fee", lambda c: format_money(c, 2))})
    assert out.columns == ["area", "Listings", "avg_price", "Total value", "share", "Fee"]
    rows = [tuple(r) for r in out.orderBy("area").collect()]
    # format_number rounds the binary double half to even: 0.125 is an exact tie and goes down to
    # 0.12, while 12.35 is stored just below 12.35 and goes to 12.3.
    assert rows == [("north", "1,234", "$412,090", "$1,234.5M", "12.3%", "$0.12"),
                    ("south", "0", None, "$0.0M", "0.0%", "$2.50")]


def test_unknown_columns_are_an_error(spark):
    df = spark.createDataFrame([(1,)], "a INT")
    with pytest.raises(ValueError):
        format_report(df, {"b": format_count})
