"""Every job with a reference SQL statement returns exactly the statement's rows."""

import pytest

from tests.compare import diff, duck, duck_rows, spark_rows
from tidewell.plans import reference_sql
from tidewell.plans.jobs import JOBS

STATEMENTS = reference_sql.all_statements()


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def tables(request, data_root):
    path = data_root / request.param
    if not path.exists():
        pytest.skip(f"no {request.param} tables")
    return str(path)


@pytest.mark.parametrize("name", sorted(STATEMENTS))
def test_job_matches_reference_sql(spark, tables, name):
    got = spark_rows(JOBS[name](spark, tables))
    want = duck_rows(duck(tables), STATEMENTS[name])
    assert got == want, diff(got, want)


def test_every_statement_names_a_job():
    assert set(STATEMENTS) <= set(JOBS)
