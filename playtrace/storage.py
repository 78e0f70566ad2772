"""Where stage outputs live, and how a job reuses them after a restart.

Stage outputs (cleaned logs, splits, features, model input, predictions) are
Parquet tables under the folder the cluster names in ``spark.checkpoint.dir``.
Each stage has a folder derived from its name, its parameters, the files of the
tables it reads (path, length and modification time), and this library's version
and code; inside it, every write goes to a new ``attempt-<time>-<uuid>`` folder.  A ``_SUCCESS`` marker
means a write finished, so a restarted job reads the first finished attempt
instead of recomputing it.  Nothing is ever overwritten or deleted: a crashed
attempt is simply left behind and ignored.
"""

from __future__ import annotations

import hashlib
import json
import pathlib
import time
import uuid
from collections.abc import Callable
from functools import lru_cache

from pyspark.sql import DataFrame, SparkSession

from playtrace import __version__

WORK_SUBDIR = "playtrace"
ATTEMPT_PREFIX = "attempt-"
# Written last into a saved model folder, so a finished save is told from a crashed one.
DONE_MARKER = "_done/_SUCCESS"


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``; an error when none is set."""
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getConf().get("spark.checkpoint.dir", None)
    sc = spark.sparkContext
    if not root:
        root = sc.getCheckpointDir()
    if not root:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a folder every executor can reach"
        )
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(root)
    return root.rstrip("/")


@lru_cache(maxsize=1)
def code_digest() -> str:
    """Digest of this package's version and source, so a changed rule never reads an old stage.

    A package that runs from a zip file has no source files on disk; its version counts alone.
    """
    h = hashlib.sha1(__version__.encode())
    pkg = pathlib.Path(__file__).resolve().parent
    for f in sorted(pkg.rglob("*.py")):
        h.update(f.relative_to(pkg).as_posix().encode())
        h.update(f.read_bytes())
    return h.hexdigest()[:12]


def fingerprint(*parts: object) -> str:
    text = json.dumps([str(p) for p in parts], sort_keys=True)
    return hashlib.sha1(text.encode("utf-8")).hexdigest()[:16]


def filesystem(spark: SparkSession, path: str):
    """The Hadoop file system that serves ``path`` (local disk, HDFS or an object store)."""
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def table_files(spark: SparkSession, path: str) -> list[str]:
    """Path, length and modification time of every file of a table; none if it doesn't exist."""
    fs, p = filesystem(spark, path)
    if not fs.exists(p):
        return []
    found, files = [], fs.listFiles(p, True)
    while files.hasNext():
        f = files.next()
        found.append(f"{f.getPath()} {f.getLen()} {f.getModificationTime()}")
    return sorted(found)


def table_signature(spark: SparkSession, path: str) -> str:
    """Digest of all files of a table, as ``table_files`` lists them."""
    return fingerprint(*table_files(spark, path)) if exists(spark, path) else "absent"


def work_path(spark: SparkSession, job: str, root: str, *params: object) -> str:
    """Folder for a job that goes on where it stopped, whatever files were added since."""
    return f"{checkpoint_root(spark)}/{WORK_SUBDIR}/{job}/{fingerprint(job, root, code_digest(), *params)}"


def stage_path(spark: SparkSession, stage: str, root: str, tables: tuple[str, ...], *params: object) -> str:
    """Folder for one stage's output, keyed by the tables it reads, its parameters and the code."""
    read = [table_signature(spark, f"{root.rstrip('/')}/{t}.parquet") for t in tables]
    return work_path(spark, stage, root, *read, *params)


def exists(spark: SparkSession, path: str) -> bool:
    fs, p = filesystem(spark, path)
    return bool(fs.exists(p))


def list_subdirs(spark: SparkSession, path: str) -> list[str]:
    """Names of the folders directly under ``path`` (empty when it does not exist)."""
    fs, p = filesystem(spark, path)
    if not fs.exists(p):
        return []
    return sorted(st.getPath().getName() for st in fs.listStatus(p) if st.isDirectory())


def is_complete(spark: SparkSession, path: str, marker: str = "_SUCCESS") -> bool:
    """True when a write to ``path`` finished (its marker file exists)."""
    return exists(spark, path.rstrip("/") + "/" + marker)


def finished_attempt(spark: SparkSession, base: str, marker: str = "_SUCCESS", latest: bool = False) -> str | None:
    """The first (or latest) finished attempt folder under ``base``, or None."""
    for d in sorted(list_subdirs(spark, base), reverse=latest):
        if d.startswith(ATTEMPT_PREFIX) and is_complete(spark, f"{base}/{d}", marker):
            return f"{base}/{d}"
    return None


def new_attempt(base: str) -> str:
    """A fresh, not yet existing folder under ``base`` for one write; later ones sort last."""
    return f"{base.rstrip('/')}/{ATTEMPT_PREFIX}{time.time_ns():020d}-{uuid.uuid4().hex}"


def mark_done(spark: SparkSession, path: str) -> None:
    """Marks a folder written by something other than a DataFrame write as finished."""
    spark.createDataFrame([("done",)], "value string").coalesce(1).write.text(
        f"{path.rstrip('/')}/_done"
    )


def write_parquet(df: DataFrame, path: str, partition_by: tuple[str, ...] = (),
                  mode: str = "errorifexists") -> None:
    """Writes ``df`` as Parquet (Spark writes ``_SUCCESS`` last).

    The default refuses to touch an existing folder; pass ``mode='overwrite'``
    to replace a table the caller owns.
    """
    writer = df.write.mode(mode)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)


def read_parquet(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.parquet(path)


def materialize(
    spark: SparkSession,
    base: str,
    build: Callable[[], DataFrame],
    partition_by: tuple[str, ...] = (),
) -> DataFrame:
    """Reads the finished table under ``base``, building and writing it first if needed."""
    done = finished_attempt(spark, base)
    if done is None:
        done = new_attempt(base)
        write_parquet(build(), done, partition_by)
    return spark.read.parquet(done)
