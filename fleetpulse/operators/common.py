"""Small distributed building blocks shared by several operators."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fleetpulse.session import checkpoint_root

_POS_BITS = 33  # monotonically_increasing_id keeps the row position in the low 33 bits


def latest_by(df: DataFrame, keys: list[str], order: list[str], values: list[str]) -> DataFrame:
    """One row per ``keys``: the ``values`` of the row that is greatest by ``order``.

    Planned as a partial + final aggregate of ``max(struct(order..., values...))``, so
    a hot key is reduced map-side before the shuffle instead of landing whole in one
    task.
    """
    fields = list(dict.fromkeys(order + values))
    best = F.max(F.struct(*[F.col(c) for c in fields])).alias("_best")
    return df.groupBy(*keys).agg(best).select(*keys, *[F.col(f"_best.{c}").alias(c) for c in values])


def global_row_number(df: DataFrame, order: list[Column], name: str = "rank") -> DataFrame:
    """Number rows 1..n in ``order`` without moving all rows into one task.

    The rows are range-partitioned, sorted and checkpointed, which fixes every row's
    partition and position. A per-partition row count (one row per partition, so a
    bounded broadcast) gives each partition its offset. The result is not re-sorted.
    """
    checkpoint_root(df.sparkSession)
    ordered = df.orderBy(*order).checkpoint(eager=True)
    mid = F.monotonically_increasing_id()
    tagged = ordered.withColumn("_mid", mid).select(
        "*",
        F.shiftright("_mid", _POS_BITS).alias("_part"),
        F.col("_mid").bitwiseAND((1 << _POS_BITS) - 1).alias("_pos"),
    )
    counts = tagged.groupBy("_part").agg(F.count(F.lit(1)).alias("_n"))
    offsets = counts.select(
        "_part",
        (F.sum("_n").over(Window.orderBy("_part")) - F.col("_n")).alias("_offset"),
    )
    return (
        tagged.join(F.broadcast(offsets), "_part")
        .withColumn(name, (F.col("_pos") + F.col("_offset") + 1).cast("int"))
        .drop("_mid", "_part", "_pos", "_offset")
    )


# Relative width of the value bins used to locate an exact percentile (0.1%).
_BIN_LOG_STEP = 0.0009995003330835331  # ln(1.001)
_LOW_BIN = -(10**9)


def exact_percentile(df: DataFrame, keys: list[str], value: str, p: float, name: str) -> DataFrame:
    """Per group of ``keys``: the smallest ``value`` such that at least a share ``p`` of the
    group's rows are at or below it (a discrete percentile), computed without holding a
    group's values in one place.

    The target rank is ``ceil(p * n)``. Values are first counted per group and 0.1%-wide
    logarithmic bin; running counts over the bins (bounded in number) find the bin that
    holds the target rank; only that bin's values are then counted per distinct value to
    pick the exact one. A hot group is thus reduced map-side at both steps.
    """
    from decimal import Decimal

    v = F.col(value)
    rows = df.filter(v.isNotNull() & ~F.isnan(v)).select(*keys, value)
    binned = rows.withColumn(
        "_bin", F.when(v > 0, F.floor(F.log(v) / F.lit(_BIN_LOG_STEP))).otherwise(F.lit(_LOW_BIN)).cast("long")
    )
    per_bin = binned.groupBy(*keys, "_bin").agg(F.count(F.lit(1)).alias("_c"))
    over_bins = Window.partitionBy(*keys).orderBy("_bin").rowsBetween(Window.unboundedPreceding, 0)
    totals = Window.partitionBy(*keys)
    ranked = per_bin.select(
        "*",
        F.sum("_c").over(over_bins).alias("_cum"),
        F.sum("_c").over(totals).alias("_n"),
    )
    target_rank = F.ceil(F.col("_n").cast("decimal(20,0)") * F.lit(Decimal(str(p)))).cast("long")
    target = ranked.withColumn("_k", target_rank).filter(
        (F.col("_cum") >= F.col("_k")) & (F.col("_cum") - F.col("_c") < F.col("_k"))
    ).select(*keys, "_bin", (F.col("_k") - (F.col("_cum") - F.col("_c"))).alias("_r"))
    in_bin = binned.join(target, keys + ["_bin"])
    per_value = in_bin.groupBy(*keys, value, "_r").agg(F.count(F.lit(1)).alias("_vc"))
    over_values = Window.partitionBy(*keys).orderBy(value).rowsBetween(Window.unboundedPreceding, 0)
    picked = per_value.withColumn("_vcum", F.sum("_vc").over(over_values)).filter(
        (F.col("_vcum") >= F.col("_r")) & (F.col("_vcum") - F.col("_vc") < F.col("_r"))
    )
    return picked.select(*keys, F.col(value).alias(name))
