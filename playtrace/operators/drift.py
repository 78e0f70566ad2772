"""Distance between the distributions of the same columns in two tables."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playtrace.operators.sequence import ordered_offsets


def distribution_distance(left: DataFrame, right: DataFrame, numeric: list[str], categories: list[str]) -> DataFrame:
    """``feature``, the non-null values on either side, and the distance between them, from 0 (equal) to 1.

    For numbers it is the largest difference between the shares of values up to any x
    (Kolmogorov-Smirnov), for categories half the sum of differences between shares (total
    variation).  It is null where a side has no value.

    Each distinct value weighs ``n_left * n_right`` times the difference of its shares, a whole
    number.  These weights add up to 0 over a column, so one running sum over all columns in turn
    gives every column's differences, spread over range partitions.
    """
    columns = [*numeric, *categories]
    sides = left.select(*columns, F.lit(True).alias("_left")).unionByName(right.select(*columns, F.lit(False).alias("_left")))
    on_left = F.col("_left")
    totals = sides.agg(F.array(*(
        F.struct(F.lit(c).alias("feature"), F.count(F.when(on_left, F.col(c))).alias("n_left"), F.count(F.when(~on_left, F.col(c))).alias("n_right")) for c in columns
    )).alias("totals")).select(F.inline("totals"))

    number, text = F.lit(None).cast("double"), F.lit(None).cast("string")
    cells = F.array(
        *(F.struct(F.lit(c).alias("feature"), F.col(c).cast("double").alias("number"), text.alias("category")) for c in numeric),
        *(F.struct(F.lit(c).alias("feature"), number.alias("number"), F.col(c).alias("category")) for c in categories),
    )
    values = sides.select("_left", F.inline(cells)).where("number is not null or category is not null")
    counts = values.groupBy("feature", "number", "category").agg(F.count_if(on_left).alias("_l"), F.count_if(~on_left).alias("_r"))
    weight = F.col("_l") * F.col("n_right") - F.col("_r") * F.col("n_left")
    weighed = counts.join(F.broadcast(totals), "feature").select("feature", "number", "category", weight.alias("_weight"))  # one row per column
    order = [F.asc("feature"), F.asc_nulls_first("number"), F.asc_nulls_first("category")]
    running = ordered_offsets(weighed, order, weight=F.col("_weight"), out="_before")
    gaps = running.groupBy("feature").agg(F.max(F.abs(F.col("_before") + F.col("_weight"))).alias("_largest"), (F.sum(F.abs("_weight")) / 2).alias("_half"))
    gap = F.when(F.col("feature").isin(*categories), F.col("_half")).otherwise(F.col("_largest"))
    distance = F.try_divide(gap.cast("double"), F.col("n_left").cast("double") * F.col("n_right"))
    return totals.join(gaps, "feature", "left").select("feature", "n_left", "n_right", distance.alias("distance"))
