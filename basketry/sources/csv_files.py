"""Purchase CSV files on storage: Spark's CSV reader, exact and wildcard paths, landing view, file streams.

Two ways in:

- ``read_purchase_csv`` is Spark's own CSV reader with the declared options:
  header row, comma, double quotes doubled inside, quoted line breaks
  (``multiLine``), header names checked against the declared columns
  (``enforceSchema=false``: a file whose header differs fails the read).
  Bytes that are not UTF-8 come back as U+FFFD and are removed.
- ``landed_objects`` lists the files with the ``binaryFile`` source and
  returns them in the shape of the landing table (key, time, size, bytes),
  so every landing-table job (header audit, row numbers, quarantine,
  exact-once ingestion) applies to files on storage unchanged.

``multiLine`` makes each file one task (a quoted line break can sit
anywhere); callers whose files hold no quoted line breaks can turn it off so
large files are split.
"""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.utils import AnalysisException

from basketry.schemas import CSV_COLUMNS, FIELDS
from basketry.sources.landing import NoMatchingFile, record_fields

CORRUPT = "_corrupt_record"
CSV_SCHEMA = T.StructType(
    [T.StructField(c, T.StringType()) for c in CSV_COLUMNS] + [T.StructField(CORRUPT, T.StringType())]
)
BINARY_FILE_SCHEMA = T.StructType(
    [
        T.StructField("path", T.StringType()),
        T.StructField("modificationTime", T.TimestampType()),
        T.StructField("length", T.LongType()),
        T.StructField("content", T.BinaryType()),
    ]
)


def _csv_options(multi_line: bool) -> dict[str, str]:
    return {
        "header": "true",
        "sep": ",",
        "quote": '"',
        "escape": '"',
        "multiLine": str(multi_line).lower(),
        "enforceSchema": "false",
        "mode": "PERMISSIVE",
        "columnNameOfCorruptRecord": CORRUPT,
        "encoding": "UTF-8",
    }


def _without_replacement_chars(c: str):
    return F.replace(F.col(c), F.lit("\ufffd"), F.lit(""))


def _shape(raw: DataFrame) -> DataFrame:
    """file_key, n_fields and the eight fields (our names), U+FFFD removed."""
    n_fields = F.when(
        F.col(CORRUPT).isNotNull(), F.size(record_fields(F.col(CORRUPT)))
    ).otherwise(F.lit(len(FIELDS)))
    return raw.select(
        F.col("_metadata.file_path").alias("file_key"),
        n_fields.cast("int").alias("n_fields"),
        *[_without_replacement_chars(c).alias(f) for c, f in zip(CSV_COLUMNS, FIELDS)],
    )


def read_purchase_csv(spark: SparkSession, path: str | list[str], multi_line: bool = True) -> DataFrame:
    """Rows of the purchase CSV files at ``path`` (a file, folder or glob) as text.

    Columns: file_key (the file path), n_fields (fields in the row), and the
    eight fields; an empty field is null, a short row gets nulls.  A missing
    path or a glob matching nothing raises ``NoMatchingFile``.
    """
    try:
        raw = spark.read.schema(CSV_SCHEMA).options(**_csv_options(multi_line)).csv(path)
    except AnalysisException as exc:
        if "PATH_NOT_FOUND" in str(exc) or "does not exist" in str(exc):
            raise NoMatchingFile(str(path)) from exc
        raise
    return _shape(raw)


def csv_file_stream(
    spark: SparkSession, folder: str, glob: str = "*.csv", max_files_per_trigger: int | None = None
) -> DataFrame:
    """New purchase CSV files landing in ``folder`` (names matching ``glob``) as a stream of rows."""
    reader = spark.readStream.schema(CSV_SCHEMA).options(**_csv_options(True)).option("pathGlobFilter", glob)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return _shape(reader.csv(folder))


def _as_landing(raw: DataFrame, root: str) -> DataFrame:
    # Keys are made relative to the landing root, like object keys in a bucket.
    key = F.regexp_replace(F.col("path"), "^.*?" + re.escape(root.rstrip("/")) + "/", "")
    return raw.select(
        key.alias("file_key"),
        F.col("modificationTime").cast("timestamp_ntz").alias("landed_at"),
        F.col("length").alias("size_bytes"),
        F.col("content").alias("body"),
    )


def landed_objects(spark: SparkSession, path: str, glob: str | None = None) -> DataFrame:
    """Files under ``path`` (all sub-folders) as landing-table rows: file_key, landed_at, size_bytes, body.

    file_key is the path below ``path``; ``glob`` filters file names.
    """
    reader = spark.read.format("binaryFile").option("recursiveFileLookup", "true")
    if glob:
        reader = reader.option("pathGlobFilter", glob)
    try:
        return _as_landing(reader.load(path), path)
    except AnalysisException as exc:
        if "PATH_NOT_FOUND" in str(exc) or "does not exist" in str(exc):
            raise NoMatchingFile(str(path)) from exc
        raise


def landed_object_stream(spark: SparkSession, folder: str, glob: str | None = None) -> DataFrame:
    """Files landing in ``folder`` as a stream of landing-table rows."""
    reader = spark.readStream.format("binaryFile").schema(BINARY_FILE_SCHEMA).option("recursiveFileLookup", "true")
    if glob:
        reader = reader.option("pathGlobFilter", glob)
    return _as_landing(reader.load(folder), folder)


def first_match(spark: SparkSession, path_glob: str) -> str:
    """The first file (by name) that a path glob matches; no match raises ``NoMatchingFile``.

    Only the listing is read (the ``binaryFile`` source skips file contents
    that are not selected), and the minimum is an aggregate, not a sort.
    """
    reader = spark.read.format("binaryFile")
    try:
        listing = reader.load(path_glob).select(F.col("path").alias("file_key"))
    except AnalysisException as exc:
        raise NoMatchingFile(path_glob) from exc
    row = listing.agg(F.min("file_key")).first()
    if row is None or row[0] is None:
        raise NoMatchingFile(path_glob)
    return row[0]
