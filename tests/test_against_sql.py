"""Every job with a DuckDB SQL specification returns exactly the SQL's rows,
on the smallest scale and on the copy with NULLs, repeated rows and keys."""

import os

import pytest

from oracle import compare
from shelfwise import jobs, sql

NAMES = sql.available()


@pytest.mark.parametrize("name", NAMES)
def test_small_scale(spark, data_root, name):
    folder = os.path.join(data_root, "sf0.001")
    assert compare(getattr(jobs, name)(spark, folder), folder, sql.load(name)) == []


@pytest.mark.parametrize("name", NAMES)
def test_odd_rows(spark, data_root, name):
    folder = os.path.join(data_root, "odd")
    if not os.path.isdir(folder):
        pytest.skip("no odd-rows copy of the tables")
    assert compare(getattr(jobs, name)(spark, folder), folder, sql.load(name)) == []


# Jobs whose results depend on wall-clock arithmetic; sf0.01 has extract runs
# inside a daylight-saving gap of the zone below.
ZONE_SENSITIVE = ["order_snapshot", "fulfillment_times", "carrier_transit_times", "status_transitions",
                  "late_extract_rows", "daily_status_counts"]
