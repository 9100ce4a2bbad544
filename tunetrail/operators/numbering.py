"""Dense 1..n numbering of a whole DataFrame in a total order, without one task.

Rows are range-partitioned in the order, each partition numbers its rows
locally, and a table with one row per partition (small by construction)
supplies the count of rows in the partitions before it. The partition of
each row is stored once in the shared folder before it is used twice, so
both uses see the same partitions even if a stage is recomputed.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tunetrail.sources.storage import reliable_checkpoint


def number_rows(
    df: DataFrame,
    order: list[Column],
    name: str = "pos",
    partitions: int | None = None,
    count_name: str | None = None,
) -> DataFrame:
    """df with `name` = the row's 1-based position in `order`, and the row
    count as `count_name` when one is given.

    `order` must be a total order over the rows for the numbers to be
    repeatable.
    """
    args = [partitions] if partitions else []
    ordered = df.repartitionByRange(*args, *order).withColumn("_part", F.spark_partition_id())
    ordered = reliable_checkpoint(df.sparkSession, ordered)
    local = ordered.withColumn("_local", F.row_number().over(Window.partitionBy("_part").orderBy(*order)))
    sizes = ordered.groupBy("_part").agg(F.count("*").alias("_n"))
    counts = [F.sum("_n").over(Window.partitionBy()).alias(count_name)] if count_name else []
    offsets = sizes.select("_part", (F.sum("_n").over(Window.orderBy("_part")) - F.col("_n")).alias("_offset"), *counts)
    numbered = local.join(F.broadcast(offsets), "_part")
    return numbered.withColumn(name, F.col("_offset") + F.col("_local")).drop("_part", "_local", "_offset")
