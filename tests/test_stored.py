"""Intermediate tables."""

from __future__ import annotations

import glob
import os
import time

from pyspark.sql import functions as F

from scholarlake.sources.tables import stored


def test_stored_tables_leave_no_shuffle_files(spark):
    root = os.environ.get("SPARK_LOCAL_DIRS") or spark.conf.get("spark.local.dir", "/tmp")
    shuffled = lambda: set(glob.glob(f"{root}/blockmgr-*/*/shuffle_*"))
    counts = spark.range(1000).groupBy((F.col("id") % 10).alias("key")).count()
    before = shuffled()
    counts.write.format("noop").mode("overwrite").save()
    assert shuffled() - before  # files of a plain write stay
    before = shuffled()
    table = stored(counts, "test")
    for _ in range(50):  # they are removed in the background
        if not shuffled() - before:
            break
        time.sleep(0.2)
    assert not shuffled() - before
    assert sorted(map(tuple, table.collect())) == [(key, 100) for key in range(10)]
