"""Stored tables: published views and tables, and versioned current-state tables.

Locations are always passed in by the caller. ``work_root`` only helps a job
that was given no location: it reads the shared folder the cluster names in
``spark.checkpoint.dir`` (or ``lendscope.work.dir`` when set), never a
machine-local temporary folder.

A *versioned table* is a folder of complete snapshots ``v00000001``,
``v00000002``, ... Each merge writes the next snapshot in full and marks it
complete with Spark's ``_SUCCESS`` file; readers take the newest complete one.
A stopped merge leaves an incomplete folder that is ignored and overwritten by
the retry, so a rerun neither loses nor repeats rows.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

WORK_DIR_KEY = "lendscope.work.dir"
_VERSION_PREFIX = "v"


def work_root(spark: SparkSession) -> str:
    """The shared folder for stored outputs of jobs given no explicit location."""
    root = spark.conf.get(WORK_DIR_KEY, None) or spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        checkpoint = spark.sparkContext.getCheckpointDir()
        root = checkpoint if checkpoint else None
    if not root:
        raise ValueError(
            f"set {WORK_DIR_KEY} or spark.checkpoint.dir to a folder shared by the cluster")
    return root.rstrip("/") + "/lendscope"


def ensure_checkpoint_dir(spark: SparkSession) -> None:
    """Make ``checkpoint()`` write to the folder named in spark.checkpoint.dir.

    The setting is read from the session; nothing is invented when it is unset.
    """
    if spark.sparkContext.getCheckpointDir() is None:
        configured = spark.conf.get("spark.checkpoint.dir", None)
        if not configured:
            raise ValueError("set spark.checkpoint.dir to a folder shared by the cluster")
        spark.sparkContext.setCheckpointDir(configured)


def has_checkpoint_dir(spark: SparkSession) -> bool:
    """True when the session names a checkpoint folder."""
    return bool(spark.sparkContext.getCheckpointDir()
                or spark.conf.get("spark.checkpoint.dir", None))


def kept_once(df: DataFrame) -> DataFrame:
    """``df`` computed once, in the session's checkpoint folder, for plans that read it several times.

    Without such a folder the plan is used as it is, and gives the same rows.
    """
    if not has_checkpoint_dir(df.sparkSession):
        return df
    ensure_checkpoint_dir(df.sparkSession)
    return df.checkpoint()


def fresh_location(spark: SparkSession, name: str) -> str:
    """A new, unused folder under the work root for one run of job ``name``."""
    return f"{work_root(spark)}/{name}/run-{uuid.uuid4().hex}"


def publish_view(df: DataFrame, name: str) -> DataFrame:
    """Expose a model as a temporary view for SQL users."""
    df.createOrReplaceTempView(name)
    return df


def publish_table(df: DataFrame, path: str, partition_by: list[str] | None = None) -> DataFrame:
    """Store ``df`` as Parquet at ``path``, replaced in full, and return the stored table."""
    writer = df.write.mode("overwrite")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    stored = df.sparkSession.read.parquet(path)
    return stored.select(*df.columns)


# --------------------------------------------------------- file system helpers

def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), hpath, jvm


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, hpath, _ = _fs(spark, path)
    return bool(fs.exists(hpath))


def is_complete(spark: SparkSession, path: str) -> bool:
    """True when ``path`` holds a finished Spark write (its _SUCCESS marker)."""
    return path_exists(spark, path.rstrip("/") + "/_SUCCESS")


def mark_complete(spark: SparkSession, path: str) -> None:
    """Write the _SUCCESS marker for a table written by several jobs (such as a merge)."""
    fs, hpath, jvm = _fs(spark, path.rstrip("/") + "/_SUCCESS")
    if not fs.exists(hpath):
        fs.create(hpath, True).close()


def remove_own(spark: SparkSession, path: str) -> None:
    """Delete a folder this run created itself (staging copies only)."""
    fs, hpath, _ = _fs(spark, path)
    fs.delete(hpath, True)


def list_children(spark: SparkSession, path: str) -> list[str]:
    """Names of the entries directly under ``path`` (empty when it does not exist)."""
    fs, hpath, _ = _fs(spark, path)
    if not fs.exists(hpath):
        return []
    return sorted(str(s.getPath().getName()) for s in fs.listStatus(hpath))


# ------------------------------------------------------------ versioned tables

class VersionedTable:
    """A current-state table kept as a sequence of complete Parquet snapshots."""

    def __init__(self, spark: SparkSession, path: str, schema=None):
        self.spark = spark
        self.path = path.rstrip("/")
        self.schema = schema

    def _versions(self) -> list[int]:
        out = []
        for name in list_children(self.spark, self.path):
            if name.startswith(_VERSION_PREFIX) and name[1:].isdigit():
                if is_complete(self.spark, f"{self.path}/{name}"):
                    out.append(int(name[1:]))
        return sorted(out)

    def latest_version(self) -> int:
        versions = self._versions()
        return versions[-1] if versions else 0

    def location(self, version: int) -> str:
        return f"{self.path}/{_VERSION_PREFIX}{version:08d}"

    def read(self, version: int | None = None) -> DataFrame | None:
        """The table at ``version`` (default: newest complete), or None when empty."""
        v = self.latest_version() if version is None else version
        if v == 0:
            if self.schema is None:
                return None
            return self.spark.createDataFrame([], self.schema)
        df = self.spark.read.parquet(self.location(v))
        return df.select(*self.schema.fieldNames()) if self.schema is not None else df

    def commit(self, df: DataFrame, version: int | None = None) -> int:
        """Write ``df`` as the next version (or exactly ``version``) and return its number."""
        v = self.latest_version() + 1 if version is None else version
        df.write.mode("overwrite").parquet(self.location(v))
        return v
