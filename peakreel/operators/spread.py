"""Keep what one task holds in memory small, however large the log."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

TASKS_PER_CORE = 16
PIECES = 16


def many_tasks(rows: DataFrame) -> int:
    spark = rows.sparkSession
    return max(int(spark.conf.get("spark.sql.shuffle.partitions")), TASKS_PER_CORE * spark.sparkContext.defaultParallelism)


def spread(rows: DataFrame, *keys: str) -> DataFrame:
    """``rows`` dealt out by ``keys`` to many tasks, for a grouping, join or window by these keys (and others).

    Adaptive execution merges the parts of a shuffle until each holds 64 MB of compressed rows. In a hash table or a
    sort these take over ten times as much. It leaves parts alone whose number was asked for.
    """
    return rows.repartition(many_tasks(rows), *keys)


def spread_for_folders(rows: DataFrame, folders: list[str], key: str) -> DataFrame:
    """``rows`` dealt out for a table partitioned by ``folders``: each folder gets at most ``PIECES`` files.

    A writer sorts its task's rows by folder, so tasks should be small, but each brings a file to every folder it has rows of.
    """
    return rows.repartition(many_tasks(rows), *folders, F.pmod(F.xxhash64(key), F.lit(PIECES)))
