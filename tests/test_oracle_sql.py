"""The core jobs agree with independent DuckDB statements of their rules."""

import pytest

from paytally import jobs
from paytally.plans.reference_sql import REFERENCE_SQL
from tests.oracle import assert_same

SCALES = ["sf0.001", "sf0.01"]


@pytest.mark.parametrize("scale", SCALES)
@pytest.mark.parametrize("name", sorted(REFERENCE_SQL))
def test_matches_reference_sql(spark, data_dir, scale, name):
    base = f"{data_dir}/{scale}"
    df = getattr(jobs, name)(spark, base)
    assert_same(df, base, REFERENCE_SQL[name], cols=df.columns)


@pytest.mark.parametrize("name", sorted(REFERENCE_SQL))
def test_matches_reference_sql_on_odd_rows(spark, data_dir, name):
    base = f"{data_dir}/odd"
    df = getattr(jobs, name)(spark, base)
    assert_same(df, base, REFERENCE_SQL[name], cols=df.columns)
