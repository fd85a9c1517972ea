"""Global order statistics without a single-task window.

``rows_before`` gives, for each distinct key, the total weight of the rows
whose key sorts strictly before it. Ranks with gaps (1 + rows before), dense
row indices of distinct values and running totals at probe points all follow
from it. The distinct keys are range-partitioned in sort order; each
partition computes its own exclusive running sum, and the per-partition
totals (one row per partition) give each partition its offset.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from marketfold.session import materialize


def _order(key: str, descending: bool, nulls_last: bool) -> Column:
    if descending:
        return F.desc_nulls_last(key) if nulls_last else F.desc_nulls_first(key)
    return F.asc_nulls_last(key) if nulls_last else F.asc_nulls_first(key)


def rows_before(
    rows: DataFrame,
    key: str,
    weight: str | None = None,
    descending: bool = False,
    nulls_last: bool = True,
    partitions: int | None = None,
) -> DataFrame:
    """One row per distinct ``key``: ``before`` = total weight of rows sorting strictly before it,
    and ``n`` = the key's own weight.

    Rows without ``weight`` count 1 each. Equal keys (nulls included) share
    one value, which is what a rank with gaps needs.
    """
    w = F.col(weight) if weight else F.lit(1)
    grouped = rows.groupBy(key).agg(F.sum(w).cast("bigint").alias("_w"))
    order = _order(key, descending, nulls_last)
    n = partitions or max(1, rows.sparkSession.sparkContext.defaultParallelism)
    # The range assignment is materialised once so that the partition ids used
    # for the offsets and for the local sums are the same.
    ranged = materialize(grouped.repartitionByRange(n, order).withColumn("_pid", F.spark_partition_id()))
    local = Window.partitionBy("_pid").orderBy(order).rowsBetween(Window.unboundedPreceding, -1)
    with_local = ranged.withColumn("_local", F.coalesce(F.sum("_w").over(local), F.lit(0).cast("bigint")))
    totals = ranged.groupBy("_pid").agg(F.sum("_w").alias("_t"))
    earlier = Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select("_pid", F.coalesce(F.sum("_t").over(earlier), F.lit(0).cast("bigint")).alias("_off"))
    return with_local.join(F.broadcast(offsets), "_pid").select(
        key, (F.col("_local") + F.col("_off")).cast("bigint").alias("before"), F.col("_w").alias("n")
    )


def with_rank(df: DataFrame, key: str, out: str, descending: bool = False, nulls_last: bool = True) -> DataFrame:
    """Add a rank with gaps on ties (SQL ``RANK``) over the whole DataFrame."""
    before = rows_before(df.select(key), key, descending=descending, nulls_last=nulls_last)
    before = before.select(F.col(key).alias("_k"), (F.col("before") + 1).alias(out))
    return df.join(before, df[key].eqNullSafe(before["_k"]), "left").drop("_k")


def with_both_ranks(df: DataFrame, key: str, desc_out: str, asc_out: str) -> DataFrame:
    """Add descending and ascending ranks with gaps, nulls last in both, from one pass.

    For a present value v the ascending rank is 1 + (rows below v) =
    1 + total - (rows above v) - (rows equal to v); nulls rank after all
    present values in either direction.
    """
    counts = rows_before(df.select(key), key, descending=True)
    total = counts.where(F.col(key).isNotNull()).select(F.coalesce(F.sum("n"), F.lit(0)).cast("bigint")).scalar()
    ranks = counts.select(
        F.col(key).alias("_k"),
        (F.col("before") + 1).alias(desc_out),
        F.when(F.col(key).isNull(), total + 1).otherwise(total - F.col("before") - F.col("n") + 1).alias(asc_out),
    )
    return df.join(ranks, df[key].eqNullSafe(ranks["_k"]), "left").drop("_k")
