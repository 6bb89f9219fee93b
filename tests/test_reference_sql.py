"""Each job agrees with its reference SQL statement (DuckDB over the same Parquet files)."""

import os

import pytest

from churnscope.plans import dashboard, jobs, marts, validation
from churnscope.plans.reference import reference_queries
from churnscope.sources import ingest
from churnscope.streaming import changes as streaming
from oracle import compare, duck_connection

REFERENCE = reference_queries()
MODULES = (jobs, validation, marts, dashboard, ingest, streaming)


def resolve(name):
    for module in MODULES:
        if hasattr(module, name):
            return getattr(module, name)
    raise LookupError(name)


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("name", sorted(REFERENCE))
def test_job_matches_reference_sql(spark, data_dir, folder, name):
    location = os.path.join(data_dir, folder)
    df = resolve(name)(spark, location)
    rows = df.collect()
    rel = duck_connection(location).execute(REFERENCE[name])
    assert [d[0] for d in rel.description] == df.columns
    problems = compare(rows, rel.fetchall(), df.columns)
    assert not problems, problems
