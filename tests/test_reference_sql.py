"""Every job whose result can be stated in SQL gives the rows of its reference SQL."""

from __future__ import annotations

import pytest

from ledgerflow.plans import jobs
from ledgerflow.sql import REFERENCE_SQL
from reference_rows import compare


@pytest.mark.parametrize("name", sorted(REFERENCE_SQL))
def test_job_equals_its_reference_sql(spark, data_root, name):
    base = f"{data_root}/sf0.001"
    assert compare(getattr(jobs, name)(spark, base), base, REFERENCE_SQL[name]) is None
