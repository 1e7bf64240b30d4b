"""Every job that has reference SQL returns the same rows as DuckDB running that SQL."""

import importlib

import pytest

from ctrlab.plans import sql as reference
from tests.oracle import compare, first_difference

MODULES = ["ctrlab.plans.cleaning", "ctrlab.plans.reports", "ctrlab.plans.sampling", "ctrlab.plans.metrics",
           "ctrlab.plans.ingest", "ctrlab.plans.modeling", "ctrlab.plans.history"]


def _job(name):
    for m in MODULES:
        mod = importlib.import_module(m)
        if hasattr(mod, name):
            return getattr(mod, name)
    raise LookupError(name)


@pytest.mark.parametrize("folder", ["small_dir", "odd_dir"])
@pytest.mark.parametrize("name", reference.available())
def test_job_matches_reference_sql(spark, request, folder, name):
    tables_dir = request.getfixturevalue(folder)
    ours, theirs, our_cols, their_cols = compare(_job(name)(spark, tables_dir), reference.reference_sql(name),
                                                 tables_dir)
    assert our_cols == their_cols
    assert len(ours) == len(theirs)
    assert first_difference(ours, theirs) is None
