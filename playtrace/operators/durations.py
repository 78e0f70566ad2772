"""Play-time statistics: per-session duration, box-plot numbers, histograms, quantiles.

Statistics that the next step needs as scalars (quartiles, min and max) come
back to the driver as a handful of numbers; exact quartiles are found by
ranking the values across range partitions, never by gathering them in one
task.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playtrace.functions.columns import hours_rounded
from playtrace.operators.sequence import ordered_offsets
from playtrace.spec import EventSpec


def session_duration(df: DataFrame, spec: EventSpec, digits: int = 5) -> DataFrame:
    """Per session: largest elapsed ms, and that in hours rounded half-up."""
    return (
        df.where(F.col(spec.session).isNotNull())
        .groupBy(spec.session)
        .agg(F.max(spec.time).alias("max_elapsed_ms"))
        .withColumn("total_hours", hours_rounded("max_elapsed_ms", digits))
    )


def exact_quantiles(values: DataFrame, column: str, probs: list[float]) -> tuple[int, list]:
    """(n, [value at each p]) with linear interpolation at position ``p * (n - 1)``.

    Exact and distributed: distinct values, with their counts, are ranked by
    range partitioning with per-block running sums, and only the values at the
    positions are read back.  A value that many rows share is one row here.
    """
    x = values.where(F.col(column).isNotNull()).select(F.col(column).cast("double").alias("_x"))
    ranked = ordered_offsets(x.groupBy("_x").agg(F.count("*").alias("_n")), [F.col("_x").asc()],
                             weight=F.col("_n"), out="_rank")
    n = ranked.agg(F.sum("_n")).first()[0]
    if not n:
        return 0, [None] * len(probs)
    positions = [p * (n - 1) for p in probs]
    wanted = sorted({int(math.floor(pos)) for pos in positions} | {int(math.ceil(pos)) for pos in positions})
    at = F.filter(F.lit(wanted), lambda p: (p >= F.col("_rank")) & (p < F.col("_rank") + F.col("_n")))
    picked = {r["at"]: r["_x"] for r in ranked.select("_x", F.explode(at).alias("at")).collect()}
    out = []
    for pos in positions:
        lo, hi = picked[int(math.floor(pos))], picked[int(math.ceil(pos))]
        out.append(lo + (pos - math.floor(pos)) * (hi - lo))
    return n, out


def grouped_medians(values: DataFrame, keys: list[str], column: str, out: str = "median") -> DataFrame:
    """Exact median of ``column`` per group of non-null ``keys``: the middle value, or the mean of the middle two.

    Distinct values are ranked over all groups at once, so a group of any size spreads over many tasks.
    """
    known = values.select(*keys, F.col(column).cast("double").alias("_x")).dropna()
    counts = known.groupBy(*keys, "_x").agg(F.count("*").alias("_n"))
    ranked = ordered_offsets(counts, [F.asc(c) for c in (*keys, "_x")], weight=F.col("_n"), out="_rank")
    groups = ranked.groupBy(*keys).agg(F.min("_rank").alias("_start"), F.sum("_n").alias("_total"))

    def covers(position: str):
        at = F.col("_start") + F.expr(position)
        return F.when((at >= F.col("_rank")) & (at < F.col("_rank") + F.col("_n")), F.col("_x"))

    middle = ranked.join(groups, keys).select(*keys, covers("(_total - 1) div 2").alias("_low"), covers("_total div 2").alias("_high"))
    return middle.groupBy(*keys).agg(((F.max("_low") + F.max("_high")) / 2).alias(out))


def box_stats(values: DataFrame, column: str) -> DataFrame:
    """One row: n, interpolated quartiles (position p*(n-1)), IQR and fences."""
    n, (q1, median, q3) = exact_quantiles(values, column, [0.25, 0.5, 0.75])
    q = values.sparkSession.createDataFrame(
        [(n, q1, median, q3)], "sessions bigint, q1 double, median double, q3 double"
    )
    return (
        q.withColumn("iqr", F.col("q3") - F.col("q1"))
        .withColumn("lo_fence", F.col("q1") - 1.5 * F.col("iqr"))
        .withColumn("hi_fence", F.col("q3") + 1.5 * F.col("iqr"))
    )


def duration_box_stats(values: DataFrame, column: str = "total_hours") -> DataFrame:
    """Quartiles, whiskers (furthest values inside the fences) and the outlier count."""
    stats = box_stats(values, column)
    lo, hi = stats.select("lo_fence").scalar(), stats.select("hi_fence").scalar()
    x = F.col(column)
    inside = (x >= lo) & (x <= hi)
    tail = values.agg(
        F.min(F.when(inside, x)).alias("lower_whisker"),
        F.max(F.when(inside, x)).alias("upper_whisker"),
        F.count_if(x.isNotNull() & ~inside).alias("outliers"),
    )
    return _one_row_merge(stats.select("sessions", "q1", "median", "q3"), tail)


def _one_row_merge(a: DataFrame, b: DataFrame) -> DataFrame:
    """Side-by-side merge of two one-row frames via a constant equi-join key."""
    return a.withColumn("_k", F.lit(1)).join(F.broadcast(b.withColumn("_k", F.lit(1))), "_k").drop("_k")


def outlier_sessions(values: DataFrame, column: str = "total_hours", key: str = "session_id") -> DataFrame:
    """Sessions below ``q1 - 1.5 iqr`` ('low') or above ``q3 + 1.5 iqr`` ('high')."""
    stats = box_stats(values, column)
    lo, hi = stats.select("lo_fence").scalar(), stats.select("hi_fence").scalar()
    x = F.col(column)
    side = F.when(x < lo, "low").when(x > hi, "high")
    return values.select(key, column, side.alias("side")).where(F.col("side").isNotNull())


def fixed_width_histogram(values: DataFrame, column: str, width: float) -> DataFrame:
    """Rows per bin of fixed ``width`` starting at the minimum; non-empty bins only."""
    x = F.col(column)
    lo = values.agg(F.min(x)).scalar()
    b = F.floor((x - lo) / F.lit(width))
    return (
        values.where(x.isNotNull())
        .groupBy(b.alias("bin"))
        .agg(F.count(F.lit(1)).alias("sessions"))
        .select(F.col("bin").cast("bigint"), (lo + F.lit(width) * F.col("bin")).alias("bin_start"),
                "sessions")
    )


def equal_width_histogram(values: DataFrame, column: str, bins: int = 20) -> DataFrame:
    """Counts in ``bins`` equal-width bins over [min, max], the maximum in the last bin.

    Every bin appears, empty ones with 0; all values go to bin 0 when min = max.
    """
    x = F.col(column)
    ext = values.agg(F.min(x).alias("lo"), F.max(x).alias("hi"))
    lo, hi = ext.select("lo").scalar(), ext.select("hi").scalar()
    width = (hi - lo) / F.lit(float(bins))
    b = F.when(hi == lo, F.lit(0)).otherwise(
        F.least(F.floor((x - lo) / width), F.lit(bins - 1))
    ).cast("int")
    counts = values.where(x.isNotNull()).groupBy(b.alias("bin")).agg(F.count(F.lit(1)).alias("sessions"))
    spark = values.sparkSession
    grid = spark.range(bins).select(F.col("id").cast("int").alias("bin"))
    # ``bins`` rows on each side: a fixed size bound.
    return (
        grid.join(F.broadcast(counts), "bin", "left")
        .select(
            "bin",
            (lo + width * F.col("bin")).alias("lower"),
            (lo + width * (F.col("bin") + 1)).alias("upper"),
            F.coalesce(F.col("sessions"), F.lit(0)).cast("bigint").alias("sessions"),
        )
    )


def approx_quantiles(values: DataFrame, column: str, probs: list[float], accuracy: int = 10_000) -> DataFrame:
    """Stored values whose rank is within ``n / accuracy`` of the nearest rank to ``p * n``.

    The sketch is asked for the value at rank ``round(p * n)`` (found from one
    count), so small inputs get the nearest rank exactly and large ones stay
    within the sketch's relative rank error.
    """
    n = values.where(F.col(column).isNotNull()).count()
    targets = []
    for p in probs:
        rank = min(max(int(math.floor(p * n + 0.5)), 1), max(n, 1))
        targets.append(min(max((rank - 0.5) / max(n, 1), 0.0), 1.0))
    arr = values.agg(F.percentile_approx(F.col(column), F.array(*[F.lit(t) for t in targets]), accuracy)
                     .alias("v"))
    cells = F.arrays_zip(F.array(*[F.lit(float(p)) for p in probs]).alias("p"), F.col("v").alias("value"))
    return arr.select(F.inline(cells)).select(F.col("p").cast("double"), F.col("value").cast("double"))
