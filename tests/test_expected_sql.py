"""Every job with expected SQL returns exactly what the SQL returns."""

import os

import pytest

import oracle
from orderlens import jobs


@pytest.mark.parametrize("name", oracle.available())
@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_job_matches_expected_sql(spark, data_dir, name, scale):
    root = os.path.join(data_dir, scale)
    if not os.path.exists(os.path.join(root, "shop_orders.parquet")):
        pytest.skip(f"no tables under {root}")
    ok, message = oracle.compare(getattr(jobs, name)(spark, root), root, name)
    assert ok, message
