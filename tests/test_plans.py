"""Physical plans: no per-row Python, and column pruning reaches the scan."""

import contextlib
import io

import pytest

from salesflow.jobs import dashboards


def plan_text(df):
    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        df.explain(mode="formatted")
    return buf.getvalue()


def test_scan_reads_only_needed_columns(spark, small_dir):
    text = plan_text(dashboards.sales_kpis(spark, small_dir))
    orders_scan = [line for line in text.splitlines() if "ReadSchema" in line and "f_order_amount" in line]
    assert orders_scan and "s_item_name" not in orders_scan[0] and "_rescued_data" not in orders_scan[0]
