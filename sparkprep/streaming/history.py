"""One clean hourly history from heat-demand files that overlap, arrive late and carry corrections.

Each line of a file gives one hour of a site. Of all lines for the same hour the one registered
last counts as a whole, so files may be loaded in any order, and again, with the same result.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..sources.delimited import BOM, HEAT_COLUMNS, HEAT_NUMBERS, number, parse_delimited, strict_ts
from .source import BATCH_BYTES, table_stream
from .upserts import add_rows, current_rows, newest

KEYS = ["site_id", "date"]
VERSION = ["reg_dt", "file_name", "line_no"]


def heat_lines(files: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Valid lines as typed rows, and the others, from (``site_id``, ``file_name``, ``body``).

    A line is valid if it has seven fields and both of its times can be read. Header and empty
    lines are left out.
    """
    body = F.regexp_replace(F.regexp_replace("body", f"^{BOM}", ""), "\r", "")
    lines = files.select("site_id", "file_name", F.posexplode(F.split(body, "\n")).alias("line_no", "line")).where("line_no > 0 and line <> ''")
    fields = parse_delimited(lines, HEAT_COLUMNS, len(HEAT_COLUMNS)).withColumns({"_date": strict_ts(F.col("DATE")), "_reg": strict_ts(F.col("REG_DT"))})
    valid = F.col("_ok") & F.col("_date").isNotNull() & F.col("_reg").isNotNull()
    figures = [number(F.col(c)) for c in HEAT_NUMBERS]
    rows = fields.where(valid).select(
        "site_id", F.col("_date").alias("date"), *[F.nanvl(f, F.lit(None)).alias(c.lower()) for f, c in zip(figures, HEAT_NUMBERS)],
        F.col("_reg").alias("reg_dt"), F.when(F.col("QUALITY") != "", F.col("QUALITY")).alias("quality"), "file_name", "line_no")
    return rows, fields.where(~valid).select("site_id", "file_name", "line_no", F.col("line").alias("raw"))


def merge_heat_files(files: DataFrame, root: str, batch: int) -> None:
    """Bring the history below ``root`` up to date with some files; bad lines go to its quarantine."""
    rows, bad = heat_lines(files)
    add_rows(newest(rows, KEYS, VERSION), f"{root}/history", batch)
    add_rows(bad, f"{root}/quarantine", batch)


def follow_heat_files(spark: SparkSession, source: str, root: str, bytes_per_batch: int = BATCH_BYTES) -> None:
    """Merge what is new in the Parquet table ``source`` of heat-demand files, and stop."""
    schema = spark.read.parquet(source).schema
    stream = table_stream(spark, source, schema, bytes_per_batch)
    merge = lambda batch, number: merge_heat_files(batch, root, number)
    stream.writeStream.foreachBatch(merge).option("checkpointLocation", f"{root}/checkpoint").trigger(availableNow=True).start().awaitTermination()


def heat_history(spark: SparkSession, root: str) -> DataFrame:
    """One row for each site and hour."""
    return current_rows(spark, f"{root}/history", KEYS, VERSION).drop("line_no")


def rejected_heat_lines(spark: SparkSession, root: str) -> DataFrame:
    """The quarantined lines with the names of their files, each once."""
    return current_rows(spark, f"{root}/quarantine", ["site_id", "file_name", "line_no"], ["raw"])
