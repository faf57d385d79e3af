"""Approximate jobs stay within their stated error of exact DuckDB counts."""

import pytest

from cohortkit.plans import cells

from helpers import duckdb_rows

COHORTS = ["population", "customer_base", "mailout_train", "mailout_test"]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_distinct_cells_within_five_percent(spark, data_root, folder):
    data_dir = f"{data_root}/{folder}"
    got = {r.cohort: r for r in cells.approx_distinct_cells(spark, data_dir).collect()}
    assert set(got) == set(COHORTS)
    for name in COHORTS:
        rows, distinct = duckdb_rows(
            data_dir, f"SELECT count(*), count(DISTINCT cell_id) FROM {name}")[0]
        assert got[name].rows == rows
        assert abs(got[name].cells - distinct) <= 0.05 * distinct


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_feature_quantiles_within_one_percent_of_rank(spark, data_root, folder):
    data_dir = f"{data_root}/{folder}"
    got = cells.approx_feature_quantiles(spark, data_dir).collect()
    features = {r.feature for r in got}
    assert features == {"households_active", "persons_in_household", "children", "birth_year"}
    values = {}
    for f in features:
        union = " UNION ALL ".join(f"SELECT CAST({f} AS DOUBLE) AS x FROM {c}" for c in COHORTS)
        unknown = " AND x <> 0" if f == "birth_year" else ""
        values[f] = [r[0] for r in duckdb_rows(
            data_dir, f"SELECT x FROM ({union}) WHERE x IS NOT NULL AND NOT isnan(x){unknown}")]
    assert len(got) == len(features) * 9
    for r in got:
        xs = values[r.feature]
        n = len(xs)
        below = sum(1 for x in xs if x < r.value)
        through = sum(1 for x in xs if x <= r.value)
        assert through > below, "the value must be one of the feature's values"
        target = r.p * n
        # Some rank held by the value lies within 0.01 n of p n.
        nearest = min(max(target, below), through)
        assert abs(nearest - target) <= 0.01 * n + 1
