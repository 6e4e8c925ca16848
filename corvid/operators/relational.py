"""Reusable relational operators: size-checked dimension joins, top-k
(global and per group) and first-match lookups."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Largest dimension (in rows, and in bytes of its values as text) that is
#: shipped to every task.  Above either the join falls back to a shuffle join,
#: which adaptive execution may still turn into a broadcast once it has seen
#: the real sizes.
BROADCAST_ROW_LIMIT = 2_000_000
BROADCAST_BYTE_LIMIT = 256 * 1024 * 1024


def bounded_broadcast(df: DataFrame, max_rows: int = BROADCAST_ROW_LIMIT,
                      max_bytes: int = BROADCAST_BYTE_LIMIT) -> DataFrame:
    """Marks ``df`` for broadcast only after measuring that it is small.

    The check reads at most ``max_rows + 1`` rows, so it costs little even
    when the side turns out to be large.  A side with more rows or bytes is
    joined by shuffle instead of being collected onto the driver.
    """
    width = F.octet_length(F.struct("*").cast("string"))
    rows, size = df.limit(max_rows + 1).select(width.alias("width")).agg(F.count("*"), F.sum("width")).first()
    return df if rows > max_rows or (size or 0) > max_bytes else F.broadcast(df)


def join_dimension(fact: DataFrame, dim: DataFrame, fact_key: str, dim_key: str,
                   columns: Sequence[str], prefix: str, how: str = "inner",
                   dim_side: DataFrame | None = None) -> DataFrame:
    """Joins a dimension to a fact table in one role.

    The dimension's ``columns`` are renamed ``prefix + name``.  ``dim_side``
    may pass an already size-checked (broadcast) version of ``dim`` so that one
    check serves several roles.
    """
    side = dim_side if dim_side is not None else bounded_broadcast(dim)
    key = f"__{prefix}key"
    renamed = side.select(F.col(dim_key).alias(key),
                          *[F.col(c).alias(prefix + c) for c in columns])
    return (fact.join(renamed, fact[fact_key] == renamed[key], how)
            .drop(key))


def top_k(df: DataFrame, order: Sequence[Column], k: int) -> DataFrame:
    """Global top ``k`` by ``order``; Spark plans it as a bounded
    ``TakeOrderedAndProject`` rather than a full sort."""
    return df.orderBy(*order).limit(k)


def top_k_per_group(df: DataFrame, keys: Sequence[str], order: Sequence[Column],
                    k: int) -> DataFrame:
    """Keeps at most ``k`` rows per group by ``order``.

    ``order`` must break every tie so that the kept rows are deterministic.
    Spark pushes the limit below the window shuffle (``WindowGroupLimit``),
    so each task ships at most ``k`` rows per group.
    """
    w = Window.partitionBy(*keys).orderBy(*order)
    return (df.withColumn("__rank", F.row_number().over(w))
            .filter(F.col("__rank") <= k).drop("__rank"))


def lookup_first(df: DataFrame, catalog: DataFrame, keys: Sequence[tuple[str, str]],
                 order: Column | str, take: Sequence[str] | dict[str, str]) -> DataFrame:
    """Left-joins the first catalog row whose keys equal the row's keys.

    ``keys`` pairs a ``df`` column with a catalog column; ``order`` ranks
    catalog rows, the smallest winning.  The catalog is first reduced to one
    row per key with ``min_by`` (a partial aggregation, no sort), so the join
    can never multiply rows.  ``take`` names the catalog columns to attach,
    or maps them to new names.
    """
    names = dict(take) if isinstance(take, dict) else {c: c for c in take}
    cat_keys = [c for _, c in keys]
    order_col = F.col(order) if isinstance(order, str) else order
    best = (catalog.groupBy(*cat_keys)
            .agg(F.min_by(F.struct(*[F.col(c) for c in names]), order_col).alias("__hit"))
            .select(*[F.col(c).alias(f"__k{i}") for i, c in enumerate(cat_keys)],
                    *[F.col(f"__hit.{c}").alias(n) for c, n in names.items()]))
    cond = None
    for i, (left, _) in enumerate(keys):
        c = df[left] == best[f"__k{i}"]
        cond = c if cond is None else cond & c
    out = df.join(bounded_broadcast(best), cond, "left")
    return out.drop(*[f"__k{i}" for i in range(len(keys))])



def spread_rows(df: DataFrame, key: str) -> DataFrame:
    """Spreads the rows of a compute-heavy step over every core when the
    input arrives in fewer partitions than there are cores (a few large
    files); an input already split more finely is left as it is, so large
    tables pay no extra shuffle."""
    cores = df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() >= cores:
        return df
    return df.repartition(cores, key)
