"""Reading corpus tables, and storing intermediate results where every executor sees them."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from playtrace.storage import WORK_SUBDIR, checkpoint_root, filesystem, new_attempt

_written: ContextVar[list[str] | None] = ContextVar("written", default=None)


def read(spark: SparkSession, root: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{root.rstrip('/')}/{name}.parquet")


def stored(df: DataFrame, name: str) -> DataFrame:
    """Writes ``df`` to a new folder under ``spark.checkpoint.dir`` and reads it back.

    This cuts the lineage: a lost executor costs the running stage only.
    """
    spark = df.sparkSession
    path = new_attempt(f"{checkpoint_root(spark)}/{WORK_SUBDIR}/llm/{name}")
    if (written := _written.get()) is not None:
        written.append(path)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


@contextmanager
def passing_tables(spark: SparkSession) -> Iterator[None]:
    """Removes the tables that ``stored`` writes inside the block when it ends; no result may be read from them later."""
    token = _written.set([])
    try:
        yield
    finally:
        for path in _written.get():
            fs, folder = filesystem(spark, path)
            fs.delete(folder, True)
        _written.reset(token)


def held_out(id_column: str = "doc_id") -> Column:
    """True for the fifth of the rows that no model may learn from, chosen by the id's checksum."""
    return F.crc32(F.col(id_column).cast("string").cast("binary")) % 5 == 0


def sample_bound(rows: int, of: int) -> int:
    """The signed 64-bit hash up to which about ``rows`` of ``of`` rows lie."""
    return min((1 << 63) - 1, rows * (1 << 64) // max(1, of) - (1 << 63))


def hashed_sample(df: DataFrame, key: str, rows: int) -> DataFrame:
    """About ``rows`` rows of ``df`` (all, if fewer), the same ones in every run, chosen by a hash of ``key``."""
    return df.where(F.xxhash64(key) <= F.lit(sample_bound(rows, df.count())))


def small_side(df: DataFrame, rows: int = 200_000) -> DataFrame:
    """A stored table of a few narrow columns, for a join: broadcast up to ``rows`` rows, shuffled beyond."""
    return F.broadcast(df) if df.count() <= rows else df
