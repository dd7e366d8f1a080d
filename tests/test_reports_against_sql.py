"""Every report job with a SQL statement returns exactly the statement's rows."""

import datetime as dt

import pytest

from trendlake.jobs import reports
from trendlake.jobs import sql as statements
from rowcompare import assert_same_rows, duckdb_rows


def _spark_rows(df):
    rows = []
    for r in df.collect():
        vals = []
        for v in r:
            if isinstance(v, dt.datetime) and v.tzinfo is None:
                # Spark returns session-zone (UTC) timestamps as naive datetimes.
                v = v.replace(tzinfo=dt.timezone.utc)
            vals.append(v)
        rows.append(tuple(vals))
    return rows


REPORTS_WITH_SQL = [n for n in statements.names() if hasattr(reports, n)]


@pytest.mark.parametrize("name", REPORTS_WITH_SQL)
@pytest.mark.parametrize("which", ["sf0.01", "odd"])
def test_job_matches_sql(spark, data_root, name, which):
    tables = f"{data_root}/{which}"
    df = getattr(reports, name)(spark, tables)
    assert_same_rows(_spark_rows(df), duckdb_rows(tables, statements.statement(name)))
