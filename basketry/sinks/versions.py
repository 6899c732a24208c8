"""Tables that are replaced together, each new version beside the older ones.

A version is a folder of complete tables.  Readers find it through a log with
one row for every switch; the newest row names the version that counts.  The row
is added last, as one small file that appears whole, so a load that fails before
leaves readers with the version they had.  Restoring an earlier version adds a row
that names it again.  One writer at a time is assumed.

Folders of versions stay until whoever runs the loads deletes them.
"""

from __future__ import annotations

import posixpath
import uuid
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from basketry.sinks import tables

LOG_SCHEMA = T.StructType(
    [
        T.StructField("number", T.LongType()),
        T.StructField("version", T.StringType()),
        T.StructField("folder", T.StringType()),
    ]
)


class NoSuchVersion(LookupError):
    """Nothing was stored yet, or no version has the requested name."""


@dataclass(frozen=True)
class VersionedTables:
    """The versions under one root folder."""

    root: str

    @property
    def log_path(self) -> str:
        return posixpath.join(self.root, "switches")

    def new_folder(self) -> str:
        """A folder for a new version (not created), with ``{table}`` where the name of each table goes.

        It is relative to the root, so the whole root can be moved.
        """
        return posixpath.join("versions", uuid.uuid4().hex[:12], "{table}")

    def path(self, folder: str, table: str) -> str:
        return posixpath.join(self.root, folder.replace("{table}", table))

    def log(self, spark: SparkSession) -> DataFrame:
        """number, version, folder of every switch so far."""
        return tables.read_or_empty(spark, self.log_path, LOG_SCHEMA)

    def switch(self, spark: SparkSession, *versions: tuple[str, str]) -> None:
        """Makes readers see the last of some complete versions, each a name and a folder."""
        last = self.log(spark).agg(F.max("number")).first()[0] or 0
        rows = [(last + i, version, folder) for i, (version, folder) in enumerate(versions, 1)]
        spark.createDataFrame(rows, LOG_SCHEMA).coalesce(1).write.mode("append").parquet(self.log_path)

    def folder(self, spark: SparkSession, version: str | None = None) -> str:
        """The folder of the version readers see, or of the latest one with a name."""
        log = self.log(spark)
        row = (log if version is None else log.where(F.col("version") == version)).orderBy(F.col("number").desc()).first()
        if row is None:
            raise NoSuchVersion(version or f"no version under {self.root}")
        return row["folder"]

    def read(self, spark: SparkSession, table: str, schema: T.StructType, version: str | None = None) -> DataFrame:
        """A table as readers see it now, or as it was in a version."""
        return tables.read_or_empty(spark, self.path(self.folder(spark, version), table), schema)

    def restore(self, spark: SparkSession, version: str) -> None:
        """Makes readers see an earlier version again."""
        self.switch(spark, (version, self.folder(spark, version)))
