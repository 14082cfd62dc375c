"""Read the landing zone: order CSV files, the review CSV export and the restaurant JSON export.

Every reader declares its schema (no inference pass, no type drift between
batches). Order files are read with ``enforceSchema`` off, so a file whose
header names or order differ from the declared columns fails the load instead
of silently shifting values. Each row is tagged with its file's path relative
to the storage root, decoded from the URI form Spark reports (so a name with a
space matches the listing).
"""

from __future__ import annotations

import os
from urllib.parse import urlparse

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tiffin.functions.columns import is_csv_path
from tiffin.schemas import ORDER_FILE_SCHEMA, RESTAURANT_FILE_SCHEMA, REVIEW_FILE_SCHEMA
from tiffin.sources import raw as R

#: CSV options shared by writers and readers: doubled quotes escape a quote,
#: and padding inside values is kept.
CSV_OPTIONS = {
    "header": "true",
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}


#: Reader options on top of CSV_OPTIONS: only an unquoted empty field is NULL,
#: while a quoted empty field ("") stays empty text. No field value is the
#: NUL character, so no text is ever mistaken for NULL.
CSV_READ_OPTIONS = {**CSV_OPTIONS, "nullValue": "\u0000"}


def root_path(root: str) -> str:
    """The path part of a storage root, without scheme or trailing slash."""
    parsed = urlparse(root)
    path = parsed.path if parsed.scheme else os.path.abspath(root)
    return path.rstrip("/")


def full_path(root: str, relative: str) -> str:
    return root.rstrip("/") + "/" + relative.lstrip("/")


def relative_file_path(root: str, uri_col: str = "_metadata.file_path") -> Column:
    """The row's source file relative to ``root``, URI escapes decoded ('+' kept)."""
    uri = F.regexp_replace(F.col(uri_col), r"\+", "%2B")
    decoded = F.url_decode(uri)
    prefix = root_path(root) + "/"
    start = F.instr(decoded, prefix) + F.lit(len(prefix))
    return F.substring(decoded, start, 1 << 30)


def read_order_files(spark: SparkSession, root: str, relative_paths: list[str]) -> DataFrame:
    """Order rows of the given files with ``landing_file``; an empty list gives no rows."""
    if not relative_paths:
        return spark.createDataFrame([], ORDER_FILE_SCHEMA).withColumn("landing_file", F.lit(None).cast("string"))
    reader = spark.read.schema(ORDER_FILE_SCHEMA).options(**CSV_READ_OPTIONS).option("enforceSchema", "false")
    df = reader.csv([full_path(root, p) for p in relative_paths])
    return df.select(*ORDER_FILE_SCHEMA.fieldNames(), relative_file_path(root).alias("landing_file"))


def wrong_headers(spark: SparkSession, root: str, relative_paths: list[str]) -> DataFrame:
    """Order files (or those of a folder) whose header is not exactly the declared columns.

    Rows are (file_path, missing_columns, unexpected_columns); both lists are empty where columns
    are out of order or repeated. A file without a line of text has no header to be wrong.
    """
    lines = spark.read.option("pathGlobFilter", "*.csv").text([full_path(root, p) for p in relative_paths])
    first = (lines.where((F.col("_metadata.file_block_start") == 0) & (F.trim("value") != ""))
             .select(relative_file_path(root).alias("file_path"), "value", F.monotonically_increasing_id().alias("place"))
             .groupBy("file_path").agg(F.min_by("value", "place").alias("header")))
    declared = F.array(*map(F.lit, ORDER_FILE_SCHEMA.fieldNames()))
    names = F.transform(F.split("header", ",", -1), lambda name: F.regexp_replace(name, '^"(.*)"$', "$1"))
    return first.select("file_path", names.alias("names")).where(F.col("names") != declared).select(
        "file_path", F.array_except(declared, "names").alias("missing_columns"),
        F.array_except("names", declared).alias("unexpected_columns"))


def read_order_folder(spark: SparkSession, root: str, folder: str) -> DataFrame:
    """Order rows of every '.csv' file in a landing folder; other names are ignored.

    Spark lists the folder itself (in parallel for many files), so no file
    list passes through the driver.
    """
    reader = (spark.read.schema(ORDER_FILE_SCHEMA).options(**CSV_READ_OPTIONS)
              .option("enforceSchema", "false").option("pathGlobFilter", "*.csv"))
    df = reader.csv(full_path(root, folder))
    return df.select(*ORDER_FILE_SCHEMA.fieldNames(), relative_file_path(root).alias("landing_file"))


def read_review_export(spark: SparkSession, path: str, stage=None) -> DataFrame:
    """Review rows; quoted text may hold commas, doubled quotes and line breaks.

    With ``stage`` (a function that stores an intermediate frame), the export
    is read in parallel: its lines are read as text (splittable, in file
    order), a record starts on a line that no earlier quoted field reaches
    into, and each record is parsed with the CSV parser. Without it,
    Spark's multi-line CSV reader is used, which reads each file in one task.
    A header that differs from the declared columns fails the read either way.
    """
    if stage is None:
        return (spark.read.schema(REVIEW_FILE_SCHEMA).options(**CSV_READ_OPTIONS)
                .option("multiLine", "true").option("enforceSchema", "false").csv(path))
    lines = (spark.read.option("lineSep", "\n").text(path)
             .select(F.col("_metadata.file_path").alias("file_path"),
                     F.monotonically_increasing_id().alias("line_no"),
                     F.col("value").alias("text")))
    recs = stage("review_records", R.records(lines, stage))
    # A record ending in CRLF keeps no trailing carriage return.
    recs = recs.withColumn("text", F.regexp_replace("text", r"\r$", ""))
    names = REVIEW_FILE_SCHEMA.fieldNames()
    headers = {tuple(h.strip() for h in r["text"].split(","))
               for r in recs.where(F.col("record_no") == 0).select("text").collect()}
    if any(h != tuple(names) for h in headers):
        raise ValueError(f"review export header {sorted(headers)} does not match the columns {names}")
    parsed = R.parse_records(recs, names, REVIEW_FILE_SCHEMA, {"nullValue": CSV_READ_OPTIONS["nullValue"]})
    return parsed.select(*names)


def read_restaurant_export(spark: SparkSession, path: str) -> DataFrame:
    """Restaurant rows from a pretty-printed JSON array, or a folder of them; each file is read in one task."""
    return spark.read.schema(RESTAURANT_FILE_SCHEMA).option("multiLine", "true").json(path)


def list_landing_folder(spark: SparkSession, root: str, folder: str) -> DataFrame:
    """The files of a landing folder: relative path, size and modification time.

    Only file metadata is read, never the content.
    """
    listing = (spark.read.format("binaryFile").load(full_path(root, folder))
               .select(relative_file_path(root).alias("file_path"),
                       F.col("length").alias("size_bytes"),
                       F.col("modificationTime").alias("modified_at")))
    return listing


def csv_files(listing: DataFrame) -> DataFrame:
    return listing.where(is_csv_path("file_path"))
