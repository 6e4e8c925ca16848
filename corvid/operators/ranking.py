"""Global positions without a single-partition window.

``row_number()`` over an unpartitioned window moves every row into one task.
Instead the rows are range-partitioned and sorted, each partition is
numbered locally, and every partition is shifted by the row count of the
partitions before it (one small row per partition reaches the driver).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from corvid.operators.relational import bounded_broadcast
from corvid.session import cut_lineage


def global_positions(df: DataFrame, order: Sequence[Column], name: str = "position",
                     partitions: int | None = None) -> DataFrame:
    """Adds the 0-based position of each row in the total order ``order``
    (which must break every tie)."""
    spark = df.sparkSession
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    keyed = df.select("*", *[o.alias(f"__o{i}") for i, o in enumerate(order)])
    keys = [F.col(f"__o{i}") for i in range(len(order))]
    # the sorted layout is checkpointed so that both passes see the same
    # range boundaries
    ranged = cut_lineage(keyed.repartitionByRange(n, *keys).sortWithinPartitions(*keys)
                         .withColumn("__pid", F.spark_partition_id()))
    counts = sorted((r["__pid"], r["count"]) for r in ranged.groupBy("__pid").count().collect())
    offsets, total = {}, 0
    for pid, cnt in counts:
        offsets[pid] = total
        total += cnt
    offset_map = F.create_map(*[x for pid, off in offsets.items()
                                for x in (F.lit(pid), F.lit(off))]) if offsets else None
    local = F.row_number().over(Window.partitionBy("__pid").orderBy(*keys)) - 1
    out = ranged.withColumn("__local", local)
    pos = (F.element_at(offset_map, F.col("__pid")) if offset_map is not None else F.lit(0)) \
        + F.col("__local")
    return out.withColumn(name, pos.cast("long")).drop(
        "__pid", "__local", *[f"__o{i}" for i in range(len(order))])


def running_totals(df: DataFrame, keys: Sequence[str], order: str, amount: str,
                   name: str = "before", partitions: int | None = None) -> DataFrame:
    """Adds the sum of ``amount`` over the rows of the same ``keys`` with a
    smaller ``order``.  Keys must not be null, and no two rows may be equal in
    keys and order.

    The rows are cut into ranges of keys and order, so a group holding most of
    them is summed by many tasks; each range then adds the total of the group's
    earlier ranges.
    """
    n = partitions or int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    ranged = cut_lineage(df.repartitionByRange(n, *keys, order).withColumn("__part", F.spark_partition_id()))
    earlier = Window.partitionBy(*keys).orderBy("__part").rowsBetween(Window.unboundedPreceding, -1)
    carried = (ranged.groupBy(*keys, "__part").agg(F.sum(amount).alias("__sum"))
               .select(*keys, "__part", F.sum("__sum").over(earlier).alias("__carry")))
    local = (Window.partitionBy("__part", *keys).orderBy(order)
             .rowsBetween(Window.unboundedPreceding, -1))
    return (ranged.withColumn("__local", F.sum(amount).over(local))
            .join(bounded_broadcast(carried), [*keys, "__part"])
            .withColumn(name, F.coalesce("__local", F.lit(0)) + F.coalesce("__carry", F.lit(0)))
            .drop("__part", "__local", "__carry"))
