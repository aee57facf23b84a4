"""Where jobs write: a fresh folder under the cluster's shared checkpoint location.

Jobs that write tables (staging, the star schema, the lake) need a location
every executor can reach. It comes from the session's `spark.checkpoint.dir`
(the folder the cluster names for checkpoints), never from a machine-local
temporary folder. Each run takes a new, uniquely named sub-folder, so runs never
collide and nothing has to be deleted first.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession


def shared_dir(spark: SparkSession) -> str:
    """The shared checkpoint folder configured for this session.

    Raises when none is configured: a job must not guess a local path.
    """
    conf = spark.conf.get("spark.checkpoint.dir", None)
    if conf:
        return conf.rstrip("/")
    current = spark.sparkContext.getCheckpointDir()
    if current:
        # SparkContext appends its own per-application folder; use its parent.
        return current.rstrip("/").rsplit("/", 1)[0]
    raise RuntimeError(
        "No shared folder is configured: set spark.checkpoint.dir (or "
        "SparkContext.setCheckpointDir) to a location all executors can reach"
    )


def new_workspace(spark: SparkSession, job: str) -> str:
    """A new, empty folder for one run of `job` under the shared folder."""
    return f"{shared_dir(spark)}/ordermill/{job}-{uuid.uuid4().hex}"


def materialize(df: DataFrame, path: str) -> DataFrame:
    """Write `df` as Parquet to a new folder and return it read back.

    This cuts the plan's lineage in one columnar pass: later jobs read the
    written files instead of recomputing `df`, and a lost executor costs only a
    re-read. The folder must not exist yet.
    """
    df.write.mode("errorifexists").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def remove_own_folder(spark: SparkSession, path: str) -> None:
    """Delete a folder this run created itself (never one given by a caller)."""
    files, hpath = _file_system(spark, path)
    files.delete(hpath, True)


def _file_system(spark: SparkSession, path: str):
    hpath = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), hpath


def put_marker(spark: SparkSession, path: str) -> None:
    """Create an empty file, which a file system shows at once or not at all."""
    files, hpath = _file_system(spark, path)
    files.create(hpath, True).close()


def matching_paths(spark: SparkSession, pattern: str) -> list[str]:
    """The files and folders whose path matches a pattern with `*`, in order; none if there is no such folder."""
    files, hpath = _file_system(spark, pattern)
    return sorted(str(status.getPath()) for status in files.globStatus(hpath) or [])
