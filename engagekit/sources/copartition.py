"""Stored copies of a table in which the rows of one key lie together."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame

from engagekit.session import scratch_path


def copartition(df: DataFrame, key: str = "HCP_ID", buckets: int | None = None) -> DataFrame:
    """``df`` written once, hash-partitioned and sorted by ``key``, and read back.

    Aggregates by ``key`` and joins on it then read the copy without moving its rows again.
    That pays where several of them follow, and costs where one would do: the write moves
    every row, and a task gets all rows of its busiest key. ``buckets`` should be the number
    of shuffle partitions, which is the default, so that other tables come to these.

    The copy is an external table with a name of its own in the session's catalog. Drop it
    there, and its folder under the checkpoint folder, once nothing reads it any more.
    """
    spark = df.sparkSession
    buckets = buckets or int(spark.conf.get("spark.sql.shuffle.partitions"))
    name = f"by_{key.lower()}_{uuid.uuid4().hex}"
    (df.repartition(buckets, key).write.bucketBy(buckets, key).sortBy(key)
     .option("path", scratch_path(spark, name)).saveAsTable(name))
    return spark.table(name)
