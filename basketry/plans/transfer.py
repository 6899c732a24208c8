"""Transfer of purchase CSV objects into a target table, under the integer-id profile.

A transfer picks one object by exact key (or the objects matching a glob),
parses its latest version like the loader (header check, lenient decoding,
missing tokens, widths, rejects) but without the null fill and with
customer ids read as whole numbers, appends the rows to the target, and
returns the whole target read back.  A missing key or an unmatched glob
fails before the target is touched.

Targets are a Parquet table folder, a qualified catalog table or a JDBC
table; each is created from a column list when absent, and existing rows stay.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from basketry.operators.loading import TYPED_COLUMNS, check_rows, loaded, rejected
from basketry.schemas import WIDTHS, purchase_column_list
from basketry.session import read_table, scratch_path
from basketry.sinks import tables
from basketry.sources import jdbc, landing

# Column list of a transfer target (integer customer ids).
TRANSFER_COLUMNS = (
    "invoice_no string, stock_code string, description string, quantity int, "
    "invoice_date timestamp_ntz, unit_price decimal(18,4), customer_id bigint, country string"
)

# The same for a relational database.
JDBC_TRANSFER_COLUMNS = purchase_column_list(with_id=False).replace(f"customer_id VARCHAR({WIDTHS['customer_id']})", "customer_id BIGINT")


@dataclass
class ParquetTarget:
    """A Parquet table folder created from a column list when absent."""

    spark: SparkSession
    path: str
    columns: str = TRANSFER_COLUMNS

    @property
    def schema(self) -> T.StructType:
        return T.StructType.fromDDL(self.columns)

    def ensure(self) -> None:
        existing = tables.read_or_empty(self.spark, self.path, self.schema)
        if not existing.inputFiles():
            self.spark.createDataFrame([], self.schema).write.mode("append").parquet(self.path)

    def append(self, df: DataFrame) -> None:
        self.ensure()
        tables.append_table(df.select(*self.schema.fieldNames()), self.path)

    def read(self) -> DataFrame:
        return self.spark.read.schema(self.schema).parquet(self.path)


@dataclass
class CatalogTarget:
    """A qualified catalog table (``schema.table``) over Parquet files, created from a column list."""

    spark: SparkSession
    name: str
    path: str
    columns: str = TRANSFER_COLUMNS

    def ensure(self) -> None:
        if "." in self.name:
            tables.create_database(self.spark, self.name.split(".", 1)[0])
        tables.create_table_if_absent(self.spark, self.name, self.columns, self.path)

    def append(self, df: DataFrame) -> None:
        self.ensure()
        names = T.StructType.fromDDL(self.columns).fieldNames()
        df.select(*names).write.insertInto(self.name)

    def read(self) -> DataFrame:
        return self.spark.table(self.name)


@dataclass
class JdbcTarget:
    """A table of a relational database, created from a column list when absent; appended in batches."""

    spark: SparkSession
    url: str
    table: str
    columns: str = JDBC_TRANSFER_COLUMNS
    batch_rows: int = 1000

    def ensure(self) -> None:
        jdbc.create_table_if_absent(self.spark, self.url, self.table, self.columns)

    def append(self, df: DataFrame) -> None:
        self.ensure()
        jdbc.append(df.select(*jdbc.column_list(self.columns)), self.url, self.table, batch_rows=self.batch_rows)

    def read(self) -> DataFrame:
        return jdbc.read_spread(self.spark, self.url, self.table, "invoice_date")


def _transfer(selected: DataFrame, target, quarantine: str | None) -> DataFrame:
    parsed = landing.parse_records(selected).where(F.col("header_ok"))
    checked = check_rows(parsed, fill=False, integer_ids=True).checkpoint(eager=True)
    if quarantine:
        tables.append_table(rejected(checked), quarantine)
    target.append(loaded(checked).select(*TYPED_COLUMNS))
    return target.read()


def transfer_purchases_csv(files: DataFrame, key: str, target, quarantine: str | None = None) -> DataFrame:
    """Append the latest version of the object ``key`` to ``target``; return the whole target."""
    versions = files.where(F.col("file_key") == F.lit(key))
    landing.require_any(versions, key)
    return _transfer(landing.latest_versions(versions), target, quarantine)


def transfer_purchases_wildcard(
    files: DataFrame, target, glob: str = landing.DEFAULT_GLOB, match: str = "first", quarantine: str | None = None
) -> DataFrame:
    """Append the first matching object (``match='first'``) or every one (``'all'``) to ``target``."""
    if match not in ("first", "all"):
        raise ValueError("match must be 'first' or 'all'")
    matched = landing.matching(files, glob)
    landing.require_any(matched, glob)
    if match == "first":
        first = matched.agg(F.min("file_key").alias("file_key"))
        matched = matched.join(first, "file_key", "left_semi")
    return _transfer(landing.latest_versions(matched), target, quarantine)


def run_transfer_purchases_csv(spark: SparkSession, tables_dir: str, key: str | None = None) -> DataFrame:
    """One transfer into a fresh Parquet target; the key defaults to the first landed purchase file by name."""
    files = read_table(spark, tables_dir, "purchase_files")
    if key is None:
        key = landing.wildcard_first(files).first().file_key
    target = ParquetTarget(spark, scratch_path(spark, "transfer-target"))
    return transfer_purchases_csv(files, key, target, scratch_path(spark, "transfer-rejects"))


def run_transfer_purchases_wildcard(spark: SparkSession, tables_dir: str) -> DataFrame:
    files = read_table(spark, tables_dir, "purchase_files")
    target = ParquetTarget(spark, scratch_path(spark, "transfer-target"))
    return transfer_purchases_wildcard(files, target, quarantine=scratch_path(spark, "transfer-rejects"))
