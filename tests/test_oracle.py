"""Each job agrees with an independent DuckDB statement of its definition,
on the smallest sample and on the table copy with nulls and repeated keys."""

import pytest

from spendlens.plans import jobs
from spendlens.plans.oracle import oracle_queries
from tests import compare

SQL = oracle_queries()


@pytest.fixture(scope="module")
def connections(data_root):
    return {name: compare.duck(str(data_root / name)) for name in ("sf0.001", "odd")
            if (data_root / name).exists()}


@pytest.mark.parametrize("name", sorted(SQL))
@pytest.mark.parametrize("sample", ["sf0.001", "odd"])
def test_matches_sql(spark, data_root, connections, name, sample):
    if sample not in connections:
        pytest.skip(f"no {sample} tables")
    df = getattr(jobs, name)(spark, str(data_root / sample))
    problem = compare.diff(df, connections[sample], SQL[name])
    assert problem is None, problem
