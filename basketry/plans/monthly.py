"""The purchases table as every month's load left it, kept as versions, and what changed between them.

``load_purchases(..., version="2022-03-01")`` stores one month's load.  When many
months are to be stored at once, ``load_monthly_versions`` parses every landed
file a single time and puts its rows into each month in which the file was the
latest of its key, with the same result as one load after another.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from basketry.operators.keys import running_total
from basketry.operators.loading import TYPED_COLUMNS, check_rows, loaded, rejected
from basketry.plans.load import PurchaseTables, valid_purchases_of
from basketry.schemas import FIELDS, PURCHASES_SCHEMA
from basketry.session import read_table, scratch_path
from basketry.sources import landing

OBJECT = ["file_key", "landed_at"]


def current_by_month(objects: DataFrame) -> tuple[DataFrame, list[dt.date]]:
    """version, file_key, landed_at: the latest object of each key at the end of every month in which any landed; and those months."""
    month = F.trunc("landed_at", "month")
    months = [r[0] for r in objects.select(month.alias("month")).distinct().orderBy("month").collect()]
    replaced = F.lead(month).over(Window.partitionBy("file_key").orderBy("landed_at"))
    listed = F.array(*[F.lit(m) for m in months])
    spans = objects.select(*OBJECT).distinct().select(*OBJECT, month.alias("since"), replaced.alias("until"))
    held = F.filter(listed, lambda m: (m >= F.col("since")) & (F.col("until").isNull() | (m < F.col("until"))))
    return spans.select(F.explode(held).alias("version"), *OBJECT), months


def numbered_by_version(checked: DataFrame, placed: DataFrame) -> DataFrame:
    """Loaded rows once for every version that holds them, numbered 1..n in each by file_key, then position.

    As in ``plans.load.number_rows``, rows of a file have consecutive ids in the checkpoint, so only files are ordered.
    """
    rows = loaded(checked).select(*TYPED_COLUMNS, *OBJECT, F.monotonically_increasing_id().alias("_mid"))
    files = rows.groupBy(*OBJECT).agg(F.min("_mid").alias("_first"), F.count(F.lit(1)).alias("_n"))
    in_order = files.join(placed, OBJECT).withColumn("_key", F.struct("version", "file_key"))
    totals = running_total(in_order, "_key", "_n", "_before")
    starts = totals.groupBy("version").agg(F.min("_before").alias("_start"))
    purchase_id = F.col("_before") - F.col("_start") + F.col("_mid") - F.col("_first") + 1
    # Dealt out evenly while each row is there once, not once for every version.
    placed_rows = rows.repartitionByRange("_mid").join(totals.join(starts, "version"), OBJECT)
    return placed_rows.select("version", purchase_id.alias("purchase_id"), *TYPED_COLUMNS)


def load_monthly_versions(
    spark: SparkSession, files: DataFrame, target: PurchaseTables, glob: str = landing.DEFAULT_GLOB
) -> list[str]:
    """Stores the load of every month in which a matching file landed; returns the versions, oldest first.

    A month's load sees the files landed by its end.  Readers are switched when
    all months are complete, and then see the latest.
    """
    selected = landing.matching(files, glob)
    landing.require_any(selected, glob)
    checked = check_rows(landing.parse_records(selected).where(F.col("header_ok"))).checkpoint(eager=True)
    placed, months = current_by_month(selected.select(*OBJECT))
    versions, folder = target.versions, target.versions.new_folder()

    def store(rows: DataFrame, table: str) -> DataFrame:
        rows.write.partitionBy("version").parquet(versions.path(folder, table))
        return spark.read.schema(rows.schema).parquet(versions.path(folder, table))

    store(rejected(checked).join(placed, OBJECT), "quarantine")
    purchases = store(numbered_by_version(checked, placed), "purchases")
    store(valid_purchases_of(purchases, "version"), "valid_purchases")
    versions.switch(spark, *[(str(m), f"{folder}/version={m}") for m in months])
    return [str(m) for m in months]


def version_changes(spark: SparkSession, target: PurchaseTables, versions: list[str]) -> DataFrame:
    """Per version and distinct row: how many more copies there are than in the version before (negative: fewer).

    Every stored row adds to its own version and takes from the next one, so one
    grouped sum compares all neighbours.  Row numbers are not compared.
    """
    parts = [
        target.versions.read(spark, "purchases", PURCHASES_SCHEMA, version).select(
            F.array(F.lit(version), F.lit(following)).alias("versions"), *FIELDS
        )
        for version, following in zip(versions, [*versions[1:], None], strict=True)
    ]
    rows = parts[0]
    for part in parts[1:]:
        rows = rows.unionAll(part)
    # All versions of a row come together once; neither of the two sums moves it again.
    counts = rows.repartition(*FIELDS).groupBy("versions", *FIELDS).agg(F.count(F.lit(1)).alias("n"))
    either = counts.select(F.posexplode("versions").alias("later", "version"), "n", *FIELDS).where(F.col("version").isNotNull())
    copies = F.sum(F.when(F.col("later") == 0, F.col("n")).otherwise(-F.col("n")))
    changed = either.groupBy("version", *FIELDS).agg(copies.alias("copies")).where(F.col("copies") != 0)
    return changed.select(F.col("version").cast("date").alias("version"), *FIELDS, "copies")


def run_version_purchases_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What each month's load of the purchases table changed."""
    target = PurchaseTables(scratch_path(spark, "purchase-versions"))
    versions = load_monthly_versions(spark, read_table(spark, tables_dir, "purchase_files"), target)
    return version_changes(spark, target, versions)
