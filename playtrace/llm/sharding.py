"""Dealing documents into shards of nearly equal bytes, tokens and rows.

Equal texts are a group.  Groups are bundled by hash into about ``UNITS``
units, a group that would outweigh a unit gets units of its own, and the units
are placed one after the other, heaviest first, in the shard whose room left
points most in the unit's direction (the largest dot product).  Units are few
whatever the input's size, so they are placed on the driver.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from playtrace.llm.tables import stored
from playtrace.llm.tokens import Encoder, parse_ranks

UNITS = 4096
LOADS = ["size", "tokens", "rows"]


@lru_cache(maxsize=1)
def _encoder(ranks: bytes) -> Encoder:
    return Encoder(parse_ranks(ranks))


def with_tokens(texts: DataFrame, ranks: bytes) -> DataFrame:
    """``tokens``, the number of token ids, in place of the last column, ``text``."""
    schema = T.StructType([*texts.drop("text").schema, T.StructField("tokens", T.LongType())])
    names = schema.names
    shared = texts.sparkSession.sparkContext.broadcast(ranks)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = _encoder(shared.value)
        for batch in batches:
            *others, text = batch.columns
            tokens = pa.array([len(ids) for ids in encoder.encode(text)], pa.int64())
            yield pa.RecordBatch.from_arrays([*others, tokens], names)

    return texts.mapInArrow(count, schema)


def place_units(loads: np.ndarray, shards: int) -> np.ndarray:
    """The shard of each unit; ``loads`` has a row per unit and a column per resource."""
    share = loads / np.maximum(loads.sum(axis=0), 1)
    room = np.full((shards, loads.shape[1]), 1 / shards)
    placed = np.zeros(len(loads), np.int64)
    for unit in np.argsort(-share.max(axis=1), kind="stable"):
        best = int(np.argmax(room @ share[unit]))
        placed[unit] = best
        room[best] -= share[unit]
    return placed


def _plan(units: pd.DataFrame, shards: int) -> pd.DataFrame:
    """Adds each unit's ``shard``, and ``start``: the rows of earlier units there.

    The units of one group go together, unless it holds over a quarter of a shard.
    """
    share = units[LOADS] / units[LOADS].sum().clip(lower=1)
    whole = share.groupby(units["heavy"]).transform("sum").max(axis=1) <= 0.25 / shards
    bundle = units["heavy"].where(whole).fillna(-1 - pd.Series(range(len(units)), units.index)).astype("object")
    code, _ = pd.factorize(bundle)
    units["shard"] = place_units(units[LOADS].groupby(code).sum().to_numpy(float), shards)[code]
    units["start"] = units.groupby("shard")["rows"].cumsum() - units["rows"]
    return units


def shard_documents(documents: DataFrame, ranks: bytes, shards: int = 8) -> DataFrame:
    """Per document: its ``size`` (text bytes plus 1), ``tokens``, text checksum, ``shard`` and gapless ``slot`` there.

    ``ranks`` is a rank file's content (see ``tokens``).  A null text has no bytes and no tokens, and the checksum of an empty one.
    """
    spark = documents.sparkSession
    text = F.coalesce("text", F.lit(""))
    texts = documents.select(
        "doc_id",
        (F.octet_length(text) + 1).cast("bigint").alias("size"),
        F.crc32(text.cast("binary")).alias("text_crc32"),
        F.xxhash64(text).alias("group"),
        text.alias("text"),
    )
    sized = stored(with_tokens(texts, ranks), "sizes").withColumn("rows", F.lit(1).cast("bigint"))
    sums = [F.sum(c).alias(c) for c in LOADS]
    totals = sized.agg(*sums).first()
    # At most UNITS groups for each resource hold over a UNITS-th of it.
    shares = F.greatest(*(F.col(c) * F.lit(UNITS) / F.lit(totals[c] or 1) for c in LOADS))
    heavy = sized.groupBy("group").agg(*sums).where(shares > 1).select("group", F.ceil(shares).alias("parts"))
    dealt = sized.join(F.broadcast(heavy), "group", "left").select(
        "doc_id", "size", "tokens", "rows", "text_crc32",
        F.when(F.col("parts").isNotNull(), F.col("group")).alias("heavy"),
        F.pmod(F.when(F.col("parts").isNotNull(), F.xxhash64("doc_id")).otherwise(F.col("group")), F.coalesce("parts", F.lit(UNITS))).alias("part"),
    ).withColumn("unit", F.xxhash64("heavy", "part"))
    units = dealt.groupBy("unit").agg(F.first("heavy").alias("heavy"), *sums).orderBy("unit").toPandas()
    units["heavy"] = units["heavy"].astype("Int64")
    plan = spark.createDataFrame(_plan(units, shards)[["unit", "shard", "start"]], "unit bigint, shard int, start bigint")
    slot = F.col("start") + F.row_number().over(Window.partitionBy("unit").orderBy("doc_id")) - 1
    return dealt.join(F.broadcast(plan), "unit").select("doc_id", "size", "tokens", "text_crc32", "shard", slot.alias("slot"))


def balanced_shards(documents: DataFrame, ranks: bytes, shards: int = 8) -> DataFrame:
    """``shard_documents`` with the law it keeps: shards are near equal in ``bytes``."""
    return shard_documents(documents, ranks, shards).select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard")
    )
