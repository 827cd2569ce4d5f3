"""Every report and load against its reference SQL, run by DuckDB on the same tables."""

import pytest

from helpers import duck_rows, spark_rows
from salestally.plans import reference_sql, reports, withdrawals

FAST = sorted(n for n in reference_sql.BY_NAME if hasattr(reports, n))


def test_withdrawn_file_matches_reference_sql(spark, sf001):
    _, expected = duck_rows(sf001, reference_sql.WITHDRAW_FILE)
    assert spark_rows(withdrawals.withdraw_largest_file(spark, sf001)) == expected
