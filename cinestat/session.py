"""Session settings and the shared folder jobs write to."""

from __future__ import annotations

import hashlib
import os
import tempfile
from collections.abc import Iterator
from contextlib import contextmanager
from pathlib import Path

from pyspark.sql import SparkSession

# Settings a catalogue job wants from any session: adaptive execution re-plans
# joins and shuffle sizes at run time and splits skewed join partitions.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
}

BATCH_ROWS = "spark.sql.execution.arrow.maxRecordsPerBatch"


def build_session(master: str | None = None, app_name: str = "cinestat", **conf: str) -> SparkSession:
    """A session with the recommended settings; ``conf`` overrides them."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    settings = {**RECOMMENDED_CONF, "spark.ui.enabled": "false", **conf}
    for key, value in settings.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def share_package(spark: SparkSession) -> None:
    """Let Python workers import this package from where it was imported
    here, for sessions started outside its folder without installing it."""
    root = str(Path(__file__).resolve().parents[1])
    known = spark.sparkContext.environment.get("PYTHONPATH", "")
    if root not in known.split(os.pathsep):
        spark.sparkContext.environment["PYTHONPATH"] = os.pathsep.join(filter(None, [known, root]))


def limit_batches(spark: SparkSession, rows: int = 1000) -> str:
    """From now on the session hands at most ``rows`` rows at once to Python;
    returns the setting before.

    Spark's usual 10,000 whole texts are tens of megabytes, held several times
    over in the executor and in each of its Python workers.
    """
    before = spark.conf.get(BATCH_ROWS)
    if not 0 < int(before) <= rows:
        spark.conf.set(BATCH_ROWS, rows)
    return before


@contextmanager
def small_batches(spark: SparkSession) -> Iterator[None]:
    """``limit_batches`` for the jobs that the block runs."""
    before = limit_batches(spark)
    try:
        yield
    finally:
        spark.conf.set(BATCH_ROWS, before)


def shared_dir(spark: SparkSession) -> str:
    """The folder every executor can reach, as the session names it.

    It is the session's checkpoint folder (``spark.checkpoint.dir``).  Only a
    local-mode session without one gets a fresh folder of its own; a cluster
    session must name it, since a machine-local folder is invisible to the
    other executors.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        sc.setCheckpointDir(configured)
        return sc.getCheckpointDir() or configured
    if not sc.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a folder shared by all executors")
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="cinestat-"))
    return sc.getCheckpointDir()


def output_dir(spark: SparkSession, job: str, data_dir: str) -> str:
    """The folder under the shared folder where ``job`` keeps its output
    for the input folder ``data_dir``.

    The path is stable within an application, so a rerun on the same input
    replaces the previous output (or, for a stream, resumes from its
    checkpoint), while runs on different inputs never share a folder.
    """
    key = hashlib.sha1(os.path.abspath(data_dir).encode("utf-8")).hexdigest()[:16]
    return os.path.join(shared_dir(spark), "cinestat", job, key)
