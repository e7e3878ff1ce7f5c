"""Each report job equals its reference SQL, on clean and on odd tables."""

from __future__ import annotations

import pytest

from conftest import assert_same_rows, data_dir, duck
from saleslake.jobs import analysis, files, incremental, pipelines, reports, sources

CASES = sorted(
    [(m, n[:-4].lower()) for m in (analysis, reports, files, incremental, pipelines, sources) for n in dir(m)
     if n.endswith("_SQL") and callable(getattr(m, n[:-4].lower(), None))],
    key=lambda c: c[1],
)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("module,name", CASES, ids=[c[1] for c in CASES])
def test_job_matches_sql(spark, module, name, folder):
    src = data_dir(folder)
    fn = getattr(module, name)
    assert_same_rows(fn(spark, src), duck(src), getattr(module, name.upper() + "_SQL"))
