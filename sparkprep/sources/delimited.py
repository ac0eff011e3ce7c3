"""Headed CSV files as typed rows, with a quarantine of lines that do not fit.

Files are a (file_name, body) table: either read from a folder with the ``text`` source in
whole-file mode (``read_text_files``) or given as a table of file texts. Lines are split and
parsed with native expressions, so a file of any size is processed by the task holding it and
malformed lines are kept, with their file name, instead of failing the job.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..functions.columns import parse_timestamp, shift_iso_text

BOM = "\ufeff"  # UTF-8 byte-order mark as decoded text


def read_text_files(spark: SparkSession, path: str, pattern: str = "*.csv") -> DataFrame:
    """(file_name, body) for every file of a folder, one row per file."""
    df = spark.read.option("wholetext", True).option("pathGlobFilter", pattern).text(path)
    return df.select(F.element_at(F.split(F.input_file_name(), "/"), -1).alias("file_name"), F.col("value").alias("body"))


def data_lines(files: DataFrame) -> DataFrame:
    """Data lines of each file: header skipped, empty trailing text after the last newline dropped."""
    body = F.regexp_replace(F.col("body"), f"^{BOM}", "")
    body = F.regexp_replace(body, "\r?\n$", "")
    lines = files.select("file_name", F.posexplode(F.split(body, "\n")).alias("line_no", "line"))
    return lines.withColumn("line", F.regexp_replace("line", "\r$", "")).filter(F.col("line_no") > 0)


def number(field: Column) -> Column:
    """A numeric field: empty or NaN gives null; otherwise ``try_cast`` to double."""
    t = F.trim(field)
    return F.when((t == "") | (F.lower(t) == "nan"), F.lit(None).cast("double")).otherwise(t.try_cast("double"))


def parse_delimited(lines: DataFrame, columns: list[str], n_fields: int, sep: str = ",") -> DataFrame:
    """Split each line into ``n_fields`` named text fields; ``_ok`` is false when the count differs."""
    parts = F.split(F.col("line"), sep, -1)
    return lines.withColumn("_parts", parts).withColumn("_ok", F.size("_parts") == n_fields).select(
        "*", *[F.col("_parts")[i].alias(c) for i, c in enumerate(columns)]).drop("_parts")


HEAT_COLUMNS = ["DATE", "HEAT_DEMAND_HOUR_MEAN", "HEAT_DEMAND_HOUR_MAX", "HEAT_DEMAND_HOUR_MIN",
                "HEAT_DEMAND_HOUR_TOTAL", "REG_DT", "QUALITY"]
HEAT_NUMBERS = ["HEAT_DEMAND_HOUR_MEAN", "HEAT_DEMAND_HOUR_MAX", "HEAT_DEMAND_HOUR_MIN", "HEAT_DEMAND_HOUR_TOTAL"]
TS_FORMAT = "yyyy-MM-dd HH:mm:ss"


def heat_fields(files: DataFrame) -> DataFrame:
    """Every data line of the heat-demand files split into its seven text fields."""
    return parse_delimited(data_lines(files), HEAT_COLUMNS, len(HEAT_COLUMNS))


def strict_ts(c: Column) -> Column:
    """``yyyy-MM-dd HH:mm:ss`` text (exact shape) to TIMESTAMP_NTZ, else null."""
    t = F.trim(c)
    shape = t.rlike(r"^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}$")
    return F.when(shape, parse_timestamp(t, [TS_FORMAT]))


TYPED_SCHEMA = T.StructType([
    T.StructField("file_name", T.StringType()), T.StructField("date", T.TimestampNTZType()),
    *[T.StructField(c.lower(), T.DoubleType()) for c in HEAT_NUMBERS],
    T.StructField("reg_dt", T.TimestampNTZType()), T.StructField("quality", T.StringType()),
])


def heat_typed(files: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Typed rows (schema ``TYPED_SCHEMA``) and the quarantine of lines that do not fit it."""
    f = heat_fields(files)
    date, reg = strict_ts(F.col("DATE")), strict_ts(F.col("REG_DT"))
    f = f.withColumn("_date", date).withColumn("_reg", reg)
    good = F.col("_ok") & F.col("_date").isNotNull() & F.col("_reg").isNotNull()
    rows = f.filter(good).select(
        "file_name", F.col("_date").alias("date"), *[number(F.col(c)).alias(c.lower()) for c in HEAT_NUMBERS],
        F.col("_reg").alias("reg_dt"), F.when(F.col("QUALITY") == "", F.lit(None)).otherwise(F.col("QUALITY")).alias("quality"))
    bad = f.filter(~good).select("file_name", "line_no", F.col("line").alias("raw"))
    return rows, bad


def heat_documents(files: DataFrame, shift_hours: int = -9) -> tuple[DataFrame, DataFrame]:
    """``documents_of_lines`` for whole files."""
    rows, bad = documents_of_lines(data_lines(files), shift_hours, ["line_no"])
    return rows.drop("line_no"), bad


def documents_of_lines(lines: DataFrame, shift_hours: int, places: list[str]) -> tuple[DataFrame, DataFrame]:
    """Search-document rows (lower-case fields, DATE shifted and written as ISO text with
    milliseconds, REG_DT text unchanged) and the quarantine of malformed lines, with their ``places``."""
    f = parse_delimited(lines, HEAT_COLUMNS, len(HEAT_COLUMNS))
    date = strict_ts(F.col("DATE"))
    f = f.withColumn("_date", date)
    good = F.col("_ok") & F.col("_date").isNotNull()
    rows = f.filter(good).select(
        "file_name", shift_iso_text(F.col("_date"), shift_hours).alias("date"),
        *[number(F.col(c)).alias(c.lower()) for c in HEAT_NUMBERS], F.col("REG_DT").alias("reg_dt"), *places)
    bad = f.filter(~good).select("file_name", *places, F.col("line").alias("raw"))
    return rows, bad


def csv_scan(spark: SparkSession, path: str, keep: list[str] | None = None, date_cols: list[str] | None = None,
             sep: str = ",", schema=None, date_format: str | None = None) -> DataFrame:
    """A headed CSV file or folder as a DataFrame: typed by ``schema`` (inferred when not
    given), optionally only the ``keep`` columns, with ``date_cols`` parsed to times as written,
    whatever the session's zone."""
    reader = spark.read.option("header", True).option("sep", sep)
    schema = schema if schema is not None else reader.option("inferSchema", True).csv(path).schema
    if date_cols:
        fields = schema.fields if isinstance(schema, T.StructType) else spark.createDataFrame([], schema).schema.fields
        schema = T.StructType([T.StructField(f.name, T.StringType()) if f.name in date_cols else f for f in fields])
    df = reader.schema(schema).csv(path)
    if keep:
        df = df.select(*keep)
    for c in date_cols or []:
        df = df.withColumn(c, parse_timestamp(F.col(c), [date_format]) if date_format else F.col(c).try_cast("timestamp_ntz"))
    return df


def csv_dir_scan(spark: SparkSession, path: str, limit: int, sep: str = ",", schema=None) -> DataFrame:
    """The first ``limit`` CSV files of a folder in name order, stacked into one DataFrame.

    File names are listed with the binary-file source (contents are not read for the
    listing), and only the chosen files are parsed, in one read.
    """
    listing = (spark.read.format("binaryFile").option("pathGlobFilter", "*.csv").load(path)
               .select("path").orderBy(F.element_at(F.split("path", "/"), -1)).limit(limit))
    paths = [r["path"] for r in listing.collect()]
    if not paths:
        return spark.createDataFrame([], schema) if schema is not None else spark.createDataFrame([], "value string")
    reader = spark.read.option("header", True).option("sep", sep)
    reader = reader.schema(schema) if schema is not None else reader.option("inferSchema", True)
    return reader.csv(paths)
