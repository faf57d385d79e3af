"""What a snapshot's size is measured from."""

import re

from cohortkit.plans.ingest import snapshot_size


def test_no_sums_are_kept_for_every_person(spark):
    snap = spark.createDataFrame([(1, None, 2.0), (1, None, None), (None, 3, 4.0), (7, 5, 6.0)],
                                 "person_id long, a int, b double")
    size = snapshot_size(snap, ["person_id", "a", "b"])
    assert size.first().asDict() == {"rows_kept": 4, "null_cells": 4, "persons": 2}
    plan = size._jdf.queryExecution().executedPlan().toString()
    by_person = re.findall(r"keys=\[person_id[^\]]*\], functions=\[([^\]]*)\]", plan)
    assert by_person and not any(by_person)
