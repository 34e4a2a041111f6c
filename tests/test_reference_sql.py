"""Every job with reference SQL returns exactly what the SQL states.

Runs on the smallest tables and on the copy with nulls, repeated rows and
repeated keys. The trip queries are checked against brute-force all-pairs SQL.
"""

from __future__ import annotations

import pytest

from flightlens.plans import batch, ingest, results, streams, trips
from flightlens.plans.reference_sql import names, reference_sql
from tests.compare import assert_same, duck

JOBS = {}
for module in (batch, ingest, results, streams, trips):
    for attr in dir(module):
        if attr.endswith("_job"):
            JOBS[attr[: -len("_job")]] = getattr(module, attr)


@pytest.mark.parametrize("name", names())
@pytest.mark.parametrize("which", ["small_dir", "odd_dir"])
def test_job_matches_reference_sql(spark, request, name, which):
    data_dir = request.getfixturevalue(which)
    result = JOBS[name](spark, data_dir)
    assert_same(result, duck(data_dir), reference_sql(name))
