"""Every job with reference SQL returns exactly the rows its SQL states."""

import pytest

from alertwise.plans import queries as q
from alertwise.plans.reference_sql import REFERENCE_SQL
from compare import assert_same, duck
from folders import data

FOLDERS = ("sf0.01", "odd")


@pytest.mark.parametrize("folder", FOLDERS)
@pytest.mark.parametrize("name", sorted(REFERENCE_SQL))
def test_matches_reference_sql(spark, folder, name):
    base = data(folder)
    df = getattr(q, name)(spark, base)
    assert_same(df, duck(base), REFERENCE_SQL[name], f"{name}@{folder}")
