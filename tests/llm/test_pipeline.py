"""The whole pipeline on small tables: what each stage drops, keeps and changes."""

from corpus_pipeline import STAGES, drop_benchmark_leaks, keep_one_of_each_kind, run


def prose(seed, n=80):
    return " ".join(f"w{(seed * 7919 + i * 104729) % 99991}" for i in range(n))


def test_stages_drop_only_what_they_should(spark, tmp_path):
    # Invented documents; the address and the benchmark item are invented too.
    leak = prose(77, 30)
    rows = [(1, prose(1), "x"), (2, prose(1) + " more", "x"), (3, prose(3) + " a.b@example.org", None),
            (4, prose(4) + " " + leak, "x"), (5, "too short", "x"), (6, None, "x"), (7, prose(7), "x"),
            (7, prose(7), "x"), (None, prose(8), None), (9, prose(9, 30_000), "x")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, kept string")
    spark.createDataFrame([(1, leak)], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    kept = []
    for _, stage in STAGES[:-1]:
        out = stage(spark, docs, str(tmp_path))
        assert out.columns == docs.columns
        docs = spark.createDataFrame(out.collect(), docs.schema)
        kept.append(sorted((r.doc_id or 0) for r in docs.collect()))
    assert kept == [[0, 1, 2, 3, 4, 7, 7, 9], [0, 1, 3, 4, 7, 9], [0, 1, 3, 7, 9], [0, 1, 3, 7, 9]]
    assert docs.filter("doc_id = 3").first().text.endswith("<EMAIL>")
    assert {r.doc_id for r in STAGES[-1][1](spark, docs, str(tmp_path)).collect()} == {None, 1, 3, 7, 9}


def test_different_texts_under_one_id_are_different_documents(spark, tmp_path):
    # Invented documents and benchmark item.
    leak = prose(77, 30)
    rows = [(1, prose(1)), (1, prose(2)), (1, prose(2)), (1, prose(3) + " " + leak), (2, prose(4))]
    spark.createDataFrame([(1, leak)], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    kept = keep_one_of_each_kind(spark, spark.createDataFrame(rows, "doc_id long, text string"), str(tmp_path))
    kept = spark.createDataFrame(kept.collect(), kept.schema)
    assert sorted(map(tuple, kept.collect())) == sorted(set(rows))
    clean = drop_benchmark_leaks(spark, kept, str(tmp_path))
    assert sorted(map(tuple, clean.collect())) == sorted({*rows} - {rows[3]})


def test_run_over_a_folder(spark, data_root):
    assert run(spark, f"{data_root}/odd").count() > 0
