"""Writing verdicts and evidence, and replacing a table atomically.

Writers never overwrite: a path that exists is an error. A versioned
table is a folder with a data area and a commit log. A new
version is written in full to its own new data folder first; only then is a
one-row commit record naming it added to the log. Readers take the newest
committed version, so replacing the table never exposes a half-written
version, and a failed write leaves the previous version current.
"""

from __future__ import annotations

import time
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reckon.sources.readers import AVRO_FORMAT, normalize_format


def write_dataset(
    df: DataFrame, format_name: str, path: str, sep: str = ",", mode: str = "errorifexists"
) -> None:
    """Write df in a supported file format.

    By default the path must not exist yet: the library never deletes data
    it did not create. Pass mode='overwrite' only for a path you own.
    """
    fmt = normalize_format(format_name)
    writer = df.write.mode(mode)
    if fmt == "csv":
        # Spark's CSV writer strips outer spaces unless told otherwise.
        writer.options(
            header="true", sep=sep, ignoreLeadingWhiteSpace="false", ignoreTrailingWhiteSpace="false"
        ).csv(path)
    elif fmt == "json":
        writer.json(path)
    elif fmt == "parquet":
        writer.parquet(path)
    elif fmt == "avro":
        writer.format(AVRO_FORMAT).save(path)
    else:
        raise ValueError("use a JDBC writer for 'table' datasets")


class VersionedTable:
    """A table (Parquet or CSV) replaced atomically by committing complete versions.

    Nothing is deleted: each replace writes a new version folder under
    root/data, then appends a commit record under root/commits. Readers use
    the newest committed version. What was read through this object is the
    base of what it writes: if another writer has committed since, replace
    refuses. Two commits in the same moment are not told apart.
    """

    def __init__(self, spark: SparkSession, root: str, format_name: str = "parquet"):
        self.spark = spark
        self.root = root.rstrip("/")
        self.format = normalize_format(format_name)
        self.bases: list[str | None] = []

    def current_path(self) -> str | None:
        try:
            log = self.spark.read.option("recursiveFileLookup", "true").json(f"{self.root}/commits")
        except Exception as err:
            if "PATH_NOT_FOUND" in str(err) or "does not exist" in str(err):
                return None
            raise
        if "version" not in log.columns:
            return None
        newest = log.agg(F.max("version").alias("v")).collect()[0].v
        return None if newest is None else f"{self.root}/data/{newest}"

    def read(self) -> DataFrame | None:
        path = self.current_path()
        self.bases = [path]
        if path is None:
            return None
        if self.format == "csv":
            return self.spark.read.option("header", "true").csv(path)
        return self.spark.read.parquet(path)

    def replace(self, df: DataFrame) -> str:
        """Write df as a new version, commit it, and return its folder."""
        version = f"v{time.time_ns():020d}-{uuid.uuid4().hex[:8]}"
        path = f"{self.root}/data/{version}"
        write_dataset(df, self.format, path)
        if self.bases and self.current_path() not in self.bases:
            raise RuntimeError(f"{self.root} has a newer version than the one read; read it again and repeat the change")
        record = self.spark.createDataFrame([(version,)], "version string")
        record.coalesce(1).write.mode("errorifexists").json(f"{self.root}/commits/{version}")
        self.bases = self.bases and [path]
        return path


def write_summary_csv(spark: SparkSession, df: DataFrame, root: str) -> str:
    """Publish a result table as CSV with header, replacing earlier output.

    Earlier output stays on disk; the new version becomes the current one
    of the versioned folder `root`. Returns the new version's folder.
    """
    return VersionedTable(spark, root, "csv").replace(df)

