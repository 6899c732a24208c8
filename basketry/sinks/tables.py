"""Table writers: full refresh, append, dated history, and catalog registration.

Tables are Parquet folders on shared storage, optionally registered in the
session catalog as external tables so they can be read by name.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T
from pyspark.sql.utils import AnalysisException


def replace_table(df: DataFrame, path: str) -> None:
    """Full refresh: the folder afterwards holds exactly ``df``."""
    df.write.mode("overwrite").parquet(path)


def append_table(df: DataFrame, path: str, partition_by: list[str] | None = None) -> None:
    """Append ``df`` to the folder (created when absent); existing rows stay."""
    w = df.write.mode("append")
    if partition_by:
        w = w.partitionBy(*partition_by)
    w.parquet(path)


def replace_partitions(df: DataFrame, path: str, partition_by: list[str]) -> None:
    """Overwrite only the partitions present in ``df`` (dynamic partition overwrite)."""
    (
        df.write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(*partition_by)
        .parquet(path)
    )


def read_or_empty(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """The folder's rows, or an empty frame of ``schema`` when nothing was written yet."""
    try:
        return spark.read.schema(schema).parquet(path)
    except AnalysisException as exc:
        if "PATH_NOT_FOUND" in str(exc) or "does not exist" in str(exc):
            return spark.createDataFrame([], schema)
        raise


def create_database(spark: SparkSession, database: str) -> None:
    """Create the catalog database when absent."""
    spark.sql(f"CREATE DATABASE IF NOT EXISTS `{database}`")


def register_external_table(
    spark: SparkSession, name: str, path: str, schema: T.StructType, source: str = "parquet"
) -> DataFrame:
    """(Re)register ``name`` over the files at ``path`` with a declared schema.

    The table is dropped first when it exists; the files are never moved,
    copied or changed (an external table's drop leaves its files alone).
    """
    spark.sql(f"DROP TABLE IF EXISTS {name}")
    return spark.catalog.createTable(name, path=path, source=source, schema=schema)


def create_table_if_absent(spark: SparkSession, name: str, columns_ddl: str, path: str) -> None:
    """Create a Parquet table from a column list when it does not exist yet."""
    spark.sql(f"CREATE TABLE IF NOT EXISTS {name} ({columns_ddl}) USING parquet LOCATION '{path}'")
