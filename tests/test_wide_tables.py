"""Person tables have many columns; shared steps must not handle every cell as a row or buffer of its own."""

import pytest
from pyspark.sql import functions as F

from cohortkit.operators.profile import value_counts
from cohortkit.session import METHOD_LIMIT
from cohortkit.sources.tables import drop_copies, read_table


def plan(df, capsys):
    capsys.readouterr()
    df.explain()
    return capsys.readouterr().out


def test_values_are_counted_without_a_row_per_cell(spark, capsys):
    rows = spark.createDataFrame(
        [("a", 1, 0.5, "x"), ("a", 1, 2.0, None), ("b", None, -0.0, "x"), (None, 1, 0.0, "1"), (None, 1, None, "1")],
        "cohort string, whole int, part double, word string")
    counts = value_counts(rows, ["whole", "part", "word"], as_text=True)
    assert {tuple(r) for r in counts.collect()} == {
        ("a", "whole", "1", 2), ("b", "whole", None, 1), (None, "whole", "1", 2),
        ("a", "part", "0.5", 1), ("a", "part", "2", 1), ("b", "part", "0", 1), (None, "part", "0", 1),
        (None, "part", None, 1), ("a", "word", "x", 1), ("a", "word", None, 1), ("b", "word", "x", 1),
        (None, "word", "1", 2)}
    numbers = value_counts(rows, ["whole", "part"])
    assert {tuple(r) for r in numbers.filter("cohort IS NULL").collect()} == {
        (None, "whole", 1.0, 2), (None, "part", 0.0, 1), (None, "part", None, 1)}
    assert "Expand" not in plan(numbers, capsys)


def test_copies_go_without_an_aggregation_of_every_column(spark, capsys):
    rows = spark.createDataFrame([(1, "x"), (1, "x"), (2, None), (None, "y"), (None, "y")], "person_id long, word string")
    once = drop_copies(rows, ["person_id"])
    assert sorted(map(tuple, once.collect()), key=str) == [(1, "x"), (2, None), (None, "y")]
    assert "Aggregate" not in plan(once, capsys)


@pytest.mark.parametrize(("own", "want"), [("65535", "8000"), ("20000", "20000")])
def test_long_methods_are_avoided_unless_the_session_sets_a_limit(spark, tmp_path, own, want):
    before = spark.conf.get(METHOD_LIMIT)
    spark.range(3).select(F.col("id").alias("person_id")).write.parquet(f"{tmp_path}/population.parquet")
    try:
        spark.conf.set(METHOD_LIMIT, own)
        read_table(spark, str(tmp_path), "population")
        assert spark.conf.get(METHOD_LIMIT) == want
    finally:
        spark.conf.set(METHOD_LIMIT, before)
