"""Allow and block rules for web pages, found by one sorted sweep.

A host written backwards, label by label and with a closing dot, turns "this
host and all its subdomains" into a range of keys, and the ranges of any two
rules are nested or apart.  Distinct hosts and rule hosts are sorted together;
the last rule host before a host, with the rules it lies in, is the stack of
rules that can cover the host.  Only host rows are sorted, never pages, so one
host may hold any share of the pages.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from playtrace.llm.tables import stored

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
AFTER_SCHEME = r"(?s)^.*?://([^/?#]*)([^?#]*)"


def host_of(url: Column) -> Column:
    """The lower-cased host; empty for a null url or one without ``://``."""
    return F.translate(F.coalesce(F.regexp_extract(url, AFTER_SCHEME, 1), F.lit("")), UPPER, LOWER)


def path_of(url: Column) -> Column:
    """From the host's end up to a query or fragment; empty as for ``host_of``."""
    return F.coalesce(F.regexp_extract(url, AFTER_SCHEME, 2), F.lit(""))


def _host_key(host: Column) -> Column:
    return F.concat(F.array_join(F.reverse(F.split(host, r"\.")), "."), F.lit("."))


def _nested_rules(rules: DataFrame) -> DataFrame:
    """Per rule host: every rule on it or on a host above it."""
    rule = F.struct(_host_key(F.col("host")).alias("key"), "path", F.concat("host", "path").alias("rule"), "verdict")
    on_host = rules.groupBy("host").agg(F.collect_list(rule).alias("stack"))
    labels = F.split("host", r"\.")
    above = F.transform(F.sequence(F.lit(1), F.size(labels)), lambda n: F.array_join(F.slice(labels, -n, n), "."))
    upward = on_host.select(F.col("host").alias("below"), F.explode(above).alias("host"))
    return upward.join(on_host, "host").groupBy("below").agg(F.flatten(F.collect_list("stack")).alias("stack"))


def rules_by_host(hosts: DataFrame, rules: DataFrame) -> DataFrame:
    """Adds to each distinct ``host`` the array ``rules`` of the rules that cover it."""
    nested = _nested_rules(rules).select(_host_key(F.col("below")).alias("key"), F.lit(None).cast("string").alias("host"), "stack")
    keyed = hosts.select(_host_key(F.col("host")).alias("key"), "host")
    order = [F.col("key"), F.col("host").asc_nulls_first()]
    # Stored, so that a task run again sees the same blocks.
    swept = stored(
        nested.unionByName(keyed, allowMissingColumns=True)
        .repartitionByRange(*order)
        .withColumn("block", F.spark_partition_id()),
        "hosts",
    )
    last = F.last("stack", ignorenulls=True)
    # One row per block with a rule.
    ends = swept.where(F.col("stack").isNotNull()).groupBy("block").agg(F.max_by("stack", "key").alias("stack"))
    starts = (
        swept.select("block").distinct().join(ends, "block", "left")
        .select("block", last.over(Window.orderBy("block").rowsBetween(Window.unboundedPreceding, -1)).alias("before"))
    )
    within = Window.partitionBy("block").orderBy(*order).rowsBetween(Window.unboundedPreceding, 0)
    stack = F.coalesce("top", "before", F.array().cast(swept.schema["stack"].dataType))
    return (
        swept.withColumn("top", last.over(within))
        .where(F.col("host").isNotNull())
        .join(F.broadcast(starts), "block")
        .select("host", F.filter(stack, lambda r: F.col("key").startswith(r["key"])).alias("rules"))
    )


def judge_urls(pages: DataFrame, rules: DataFrame, default: str = "allow") -> DataFrame:
    """``page_id``, ``host``, ``path``, the deciding ``rule`` and the ``verdict`` of every page.

    ``rules`` has ``host``, ``path`` and ``verdict``.  A rule covers its host
    and all subdomains where the page's path starts with its own; the longest
    one decides, and ``default`` holds where none does.
    """
    located = pages.select("page_id", host_of(F.col("url")).alias("host"), path_of(F.col("url")).alias("path"))
    fitting = F.filter("rules", lambda r: F.col("path").startswith(r["path"]))
    longest = F.array_max(F.transform(fitting, lambda r: F.struct(F.length(r["rule"]).alias("n"), r["rule"].alias("rule"), r["verdict"].alias("verdict"))))
    return (
        located.join(rules_by_host(located.select("host").distinct(), rules), "host", "left")
        .withColumn("best", longest)
        .select("page_id", "host", "path", F.col("best.rule").alias("rule"), F.coalesce("best.verdict", F.lit(default)).alias("verdict"))
    )
