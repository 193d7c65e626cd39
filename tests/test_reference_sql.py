"""Every job with a fully determined result equals its reference SQL on the dirty sample tables."""

import pytest

from airtime.plans import jobs
from airtime.plans.reference_sql import reference_sql
from tests.compare import diff

SQL = reference_sql()


@pytest.mark.parametrize("name", sorted(SQL))
def test_job_matches_reference_sql(spark, data_dir, name):
    folder = f"{data_dir}/odd"
    assert diff(getattr(jobs, name)(spark, folder), folder, SQL[name]) is None
