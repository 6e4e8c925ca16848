"""As-of lookups: for each probe row, the latest event of the same key with a
smaller order value.

A plain window partitioned by key would put every row of a hot key into one
task.  Where a key has too many rows for that, the order axis is cut into ranges
at approximate quantiles of the busy keys: the window runs per (key, range), and
the last event of each earlier range is carried forward from a small
per-(key, range) table.  The busiest key decides the number of ranges, so a task
holds about as many of its rows however large it grows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from corvid.session import cut_lineage

#: Rows of one key that a task handles together.
KEY_ROWS = 200_000


def _range_of(order_col: str, bounds: Sequence[float]):
    if not bounds:
        return F.lit(0)
    arr = F.array(*[F.lit(float(b)) for b in bounds])
    return F.size(F.filter(arr, lambda b: b < F.col(order_col).cast("double")))


def last_event_before(probes: DataFrame, events: DataFrame, key: str, order: str,
                      event_cols: Sequence[str], ranges: int | None = None,
                      result: str = "prior") -> DataFrame:
    """Adds struct column ``result`` to ``probes``: the ``event_cols`` of the
    event with the same ``key`` and the largest ``order`` strictly below the
    probe's, or null when there is none.

    ``order`` must be an integer column present in both inputs.  ``ranges``
    fixes the number of order ranges, which otherwise follows the busiest key.
    """
    probe_cols = probes.columns
    ev = events.select(F.col(key).alias("__key"), F.col(order).cast("long").alias("__ord"),
                       F.struct(*[F.col(c) for c in event_cols]).alias("__ev"))
    pr = probes.select(F.col(key).alias("__key"), F.col(order).cast("long").alias("__ord"),
                       F.struct(*[F.col(c) for c in probe_cols]).alias("__probe"))
    both = cut_lineage(ev.unionByName(pr, allowMissingColumns=True))

    per_key = both.groupBy("__key").count()
    busiest = per_key.agg(F.max("count")).first()[0] or 0
    ranges = ranges or 1 + busiest // KEY_ROWS
    busy = both.join(per_key.filter(F.col("count") * 2 > busiest), "__key", "left_semi")
    probs = [i / ranges for i in range(1, ranges)]
    bounds = busy.agg(F.percentile_approx(F.col("__ord").cast("double"), probs, 10000)).first()[0] \
        if ranges > 1 else []
    bounds = sorted(set(bounds or []))
    both = both.withColumn("__rng", _range_of("__ord", bounds))

    # last event strictly before each row, inside its own range
    w = (Window.partitionBy("__key", "__rng").orderBy("__ord")
         .rangeBetween(Window.unboundedPreceding, -1))
    inner = (both.withColumn("__in", F.last("__ev", ignorenulls=True).over(w))
             .filter(F.col("__probe").isNotNull())
             .select("__probe", "__key", "__rng", "__in"))

    # last event of every earlier range of the key: one row per (key, range),
    # so even a hot key has at most ``ranges`` rows here
    per_range = (both.filter(F.col("__probe").isNull())
                 .groupBy("__key", "__rng")
                 .agg(F.max_by("__ev", "__ord").alias("__last")))
    grid = (both.select("__key", "__rng").distinct()
            .join(per_range, ["__key", "__rng"], "left"))
    wr = Window.partitionBy("__key").orderBy("__rng").rowsBetween(Window.unboundedPreceding, -1)
    carry = grid.select("__key", "__rng",
                        F.last("__last", ignorenulls=True).over(wr).alias("__carry"))

    return (inner.join(carry, ["__key", "__rng"], "left")
            .select(*[F.col(f"__probe.{c}").alias(c) for c in probe_cols],
                    F.coalesce("__in", "__carry").alias(result)))
