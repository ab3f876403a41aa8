"""Published outputs: every run writes a new version, and readers find the newest complete one.

A run writes all its tables under a version folder of its own and marks the version
complete last. Readers that ask for the newest version therefore see all tables of one
run or all of another, also while a run is writing and after one that failed.
Earlier versions stay for readers that still use them; ``earlier_versions`` names
those that may be deleted.
"""

from __future__ import annotations

import hashlib
import time
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from staysight.session import is_complete, shared_dir

_MARKER = "complete"


def published_dir(spark: SparkSession, name: str, data_dir: str, kind: str = "published") -> str:
    """Where a job publishes what it makes from a data folder, the same in every run."""
    data = hashlib.sha256(data_dir.rstrip("/").encode()).hexdigest()[:16]
    return f"{shared_dir(spark, kind)}/{name}/{data}"


def _matching(spark: SparkSession, pattern: str) -> list[str]:
    path = spark._jvm.org.apache.hadoop.fs.Path(pattern)
    return [str(f.getPath()) for f in path.getFileSystem(spark._jsc.hadoopConfiguration()).globStatus(path) or []]


def complete_versions(spark: SparkSession, folder: str) -> list[str]:
    """The complete versions published in ``folder``, oldest first."""
    marker = f"/{_MARKER}/_SUCCESS"
    return sorted(found.removesuffix(marker) for found in _matching(spark, f"{folder}/v-*{marker}"))


def latest_version(spark: SparkSession, folder: str) -> str | None:
    """The newest complete version, or None if there is none."""
    return next(reversed(complete_versions(spark, folder)), None)


def earlier_versions(spark: SparkSession, folder: str) -> list[str]:
    """Versions that a newer complete one has replaced, unfinished ones included."""
    newest = latest_version(spark, folder)
    return [] if newest is None else sorted(v for v in _matching(spark, f"{folder}/v-*") if v < newest)


def unfinished_version(spark: SparkSession, folder: str) -> str | None:
    """The version that the last run left unfinished, or None if it finished."""
    newest = max(_matching(spark, f"{folder}/v-*"), default=None)
    return None if newest is None or is_complete(spark, f"{newest}/{_MARKER}") else newest


@contextmanager
def new_version(spark: SparkSession, folder: str, resume: bool = False) -> Iterator[str]:
    """A version folder to write to, published when the block ends without an error.

    With ``resume`` the version that a stopped run left unfinished is taken up again; only
    one such run may write to a folder at a time.
    """
    version = unfinished_version(spark, folder) if resume else None
    version = version or f"{folder}/v-{time.time_ns():020d}-{uuid.uuid4().hex[:8]}"
    yield version
    spark.range(1).write.mode("overwrite").parquet(f"{version}/{_MARKER}")


def read_published(spark: SparkSession, folder: str, *tables: str) -> list[DataFrame]:
    """Tables of the newest complete version, all from the same run."""
    version = latest_version(spark, folder)
    if version is None:
        raise FileNotFoundError(f"nothing has been published in {folder}")
    return [spark.read.parquet(f"{version}/{table}") for table in tables]
