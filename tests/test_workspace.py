"""Tables stored between the steps of a job."""

import time

from pyspark.sql import functions as F

from tavola.workspace import SHUFFLE_CLEANUP, stored


def _shuffle_files(spark) -> set[str]:
    files = spark._jvm.org.apache.spark.SparkEnv.get().blockManager().diskBlockManager().getAllFiles()
    names = (files.apply(i).getName() for i in range(files.size()))
    return {name for name in names if name.startswith("shuffle_")}


def test_a_stored_table_leaves_no_shuffle_files(spark):
    setting, before = spark.conf.get(SHUFFLE_CLEANUP), _shuffle_files(spark)
    rows = spark.range(1000).repartition(4).groupBy((F.col("id") % 7).alias("k")).count()
    table, _ = stored(rows, "cleaned")
    for _ in range(50):  # they are deleted in the background
        if not _shuffle_files(spark) - before:
            break
        time.sleep(0.1)
    assert not _shuffle_files(spark) - before
    assert table.count() == 7 and rows.count() == 7
    assert spark.conf.get(SHUFFLE_CLEANUP) == setting
