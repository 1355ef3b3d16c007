"""Every report that has reference SQL returns exactly what the SQL returns."""

import pytest

from streamlens.plans import batch
from streamlens.plans.reference_sql import REFERENCE_SQL
from tests.compare import assert_same

JSON_COLUMNS = ("json",)


@pytest.mark.parametrize("name", sorted(REFERENCE_SQL))
def test_matches_reference_sql(spark, tables_dir, name):
    df = getattr(batch, name)(spark, tables_dir)
    assert_same(df, tables_dir, REFERENCE_SQL[name], JSON_COLUMNS)
