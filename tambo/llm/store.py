"""Intermediate tables in the shared folder of the cluster."""

from __future__ import annotations

import gc
from weakref import WeakKeyDictionary

from pyspark.sql import DataFrame, SparkSession

from tambo.session import new_work_dir

#: Paths of the tables that this process has written here.
_paths: WeakKeyDictionary[DataFrame, str] = WeakKeyDictionary()


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` once to a job-owned Parquet table in the shared folder and read it back.

    This cuts the lineage (a lost executor costs no earlier work), and Spark
    then knows the table's true size when it chooses between a broadcast and a
    shuffle join.
    """
    spark = df.sparkSession
    path = new_work_dir(spark, name)
    df.write.parquet(path)
    release_shuffles(spark)
    table = spark.read.schema(df.schema).parquet(path)
    _paths[table] = path
    return table


def discard(*tables: DataFrame) -> None:
    """Delete tables that ``stored`` made, once nothing reads them any more."""
    for table in tables:
        path = table.sparkSession._jvm.org.apache.hadoop.fs.Path(_paths.pop(table))
        path.getFileSystem(table.sparkSession._jsc.hadoopConfiguration()).delete(path, True)


def release_shuffles(spark: SparkSession) -> None:
    """Let Spark delete the shuffle files of finished steps.

    Spark removes them when the driver collects the plan objects as garbage,
    which may otherwise happen long after the disk was needed.
    """
    gc.collect()
    spark.sparkContext._jvm.System.gc()
