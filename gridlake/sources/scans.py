"""Scans of well-packed documents in tasks of bounded size."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# A compressed document grows about a hundredfold when its hours and flows become rows.
TASK_BYTES = 8 * 1024 * 1024


def in_small_tasks(docs: DataFrame, folders: list[str], task_bytes: int = TASK_BYTES) -> DataFrame:
    """Read the files under ``folders`` in tasks of about ``task_bytes``, however many there are.

    Spark packs more files into a task the larger a table is, and the rows
    that a task sorts grow with it.  It packs by the size of what is scanned
    together, so a large table is scanned as a union of groups of its files.
    No row is shuffled for it, and a file larger than that keeps Spark's splits.
    """
    spark = docs.sparkSession
    size = sum(stored_bytes(spark, folder) for folder in folders)
    groups = -(-size // (task_bytes * spark.sparkContext.defaultParallelism))
    if groups < 2:
        return docs
    # Every file is in one group; the others are left out before anything is read.
    group = F.pmod(F.xxhash64("_metadata.file_path"), F.lit(groups))
    return reduce(DataFrame.unionAll, [docs.where(group == number) for number in range(groups)])


def stored_bytes(spark: SparkSession, folder: str) -> int:
    """The size of all files under a folder."""
    path = spark._jvm.org.apache.hadoop.fs.Path(folder)
    return path.getFileSystem(spark._jsc.hadoopConfiguration()).getContentSummary(path).getLength()
