"""Each job with reference SQL returns what the SQL returns, over the same tables."""

import pytest

from salesmart import jobs
from salesmart.plans.sql import available, reference_sql
from tests.compare import diff, duck, same
from tests.conftest import data_dir

SCALES = ["sf0.01", "odd"]


@pytest.mark.parametrize("scale", SCALES)
@pytest.mark.parametrize("name", available())
def test_matches_reference_sql(spark, name, scale):
    folder = data_dir(scale)
    df = getattr(jobs, name)(spark, folder)
    cols, expected = duck(folder, reference_sql(name))
    assert df.columns == cols, f"{df.columns} != {cols}"
    got = [tuple(r) for r in df.collect()]
    assert same(got, expected), diff(got, expected)
