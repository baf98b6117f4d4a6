"""Every query that has reference SQL returns the same rows as DuckDB, on clean and on dirty tables."""

from __future__ import annotations

import pytest

from rally.jobs import finals, listings, season
from tests.oracle import assert_same_rows, reference_names, reference_rows

JOBS = {}
for module in (finals, season, listings):
    for name in dir(module):
        fn = getattr(module, name)
        if callable(fn) and getattr(fn, "__module__", "") == module.__name__ and not name.startswith("_"):
            JOBS[name] = fn


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("name", reference_names())
def test_matches_reference(spark, data_root, name, folder):
    data_dir = f"{data_root}/{folder}"
    df = JOBS[name](spark, data_dir)
    cols, want = reference_rows(name, data_dir)
    assert df.columns == cols
    got = [tuple(r) for r in df.collect()]
    assert_same_rows(got, want)
