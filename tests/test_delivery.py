"""Delivered text files come back with the types and texts they were written from."""

from cohortkit.sources.delivery import FORMAT, read_persons_csv, with_filled


def test_texts_types_and_column_order_survive(spark, tmp_path):
    # Made-up texts full of the characters that delimit fields and lines.
    texts = [' a;b ', '"', 'c\\', 'x\ny', 'r\r\ns', '#n', None, "", "007", " ", "é\t", 'q"";"']
    rows = [(i, t, float("nan") if i % 5 == 0 else i / 3, None if i % 2 else i) for i, t in enumerate(texts)]
    df = spark.createDataFrame(rows, "person_id long, branch string, share double, code int")
    df.select("code", "branch", "share", "person_id").write.options(**FORMAT).csv(f"{tmp_path}/t")
    got = with_filled(read_persons_csv(spark, f"{tmp_path}/t", df.schema), ["branch", "share"]).collect()
    want = [(i, t or None, None if x != x else x, c, bool(t) + (x == x)) for i, t, x, c in rows]
    assert sorted(map(tuple, got)) == want
