"""Jobs over feeds and file drops: heat-demand CSV files (typed scan with quarantine, batch
export), meter-day documents for a search index, vibration records nested per channel, the
media file catalogue and image metadata."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import profile
from ..session import work_path
from ..sources import delimited, files, sinks
from ..streaming.history import follow_heat_files, heat_history
from .common import table


def heat_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """The heat-demand feed as (file_name, body), one row per CSV file."""
    return table(spark, data_dir, "heat_feed_files").select("file_name", "body")


def heat_feed_typed_scan(spark: SparkSession, data_dir: str, quarantine_path: str | None = None) -> DataFrame:
    """Every heat-demand line as a typed row; lines that do not fit are written to a
    quarantine table with their file name and raw text."""
    rows, bad = delimited.heat_typed(heat_files(spark, data_dir))
    bad.write.mode("overwrite").parquet(quarantine_path or work_path(spark, "heat_quarantine"))
    return rows


def heat_feed_batch_export(spark: SparkSession, data_dir: str, out_path: str | None = None, first: int = 30) -> DataFrame:
    """The first ``first`` files by name stacked, lower-cased, projected and exported as CSV.

    Picking files is a top-k on the file names only; the bodies of the chosen files are
    then joined back, so no file text passes through a sort.
    """
    f = heat_files(spark, data_dir)
    names = f.select("file_name").orderBy("file_name").limit(first)
    chosen = f.join(F.broadcast(names), "file_name", "left_semi")
    rows, _bad = delimited.heat_documents(chosen, shift_hours=0)
    out = rows.drop("file_name")
    dest = out_path or work_path(spark, "heat_export")
    out.write.mode("overwrite").option("header", True).csv(dest)
    return out


def meter_days(spark: SparkSession, data_dir: str) -> DataFrame:
    return table(spark, data_dir, "meter_days")


def meter_day_documents(spark: SparkSession, data_dir: str, out_path: str | None = None) -> DataFrame:
    """One JSON document per meter-day with its record id, also written as bulk NDJSON."""
    docs = sinks.to_documents(meter_days(spark, data_dir), "rec_id", date_formats={"DT": "yyyy-MM-dd"})
    sinks.document_sink(docs, out_path or work_path(spark, "meter_docs"), "meter_days")
    return docs


def vibration_channel_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """The rows of each channel name nested as one list of records sorted by vibe_id."""
    df = table(spark, data_dir, "vibration_channels").select(
        "name", "vibe_id", "device_id", "measured_at", "rms", "peak", "kurt", "status")
    return profile.group_records(df, "name", "vibe_id")


def media(spark: SparkSession, data_dir: str) -> DataFrame:
    return table(spark, data_dir, "media_files")


def media_file_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Kind (from content only), size in MB and file time of every file of the drop."""
    return files.file_catalog(media(spark, data_dir))


def image_metadata(spark: SparkSession, data_dir: str) -> DataFrame:
    """Width, height, format and colour mode of every PNG image of the drop."""
    return files.image_metadata(media(spark, data_dir))


def heat_demand_history(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """The hourly history of every site, merged from all heat-demand files.

    With a lasting ``root``, each call merges only the files that are new.
    """
    root = root or work_path(spark, "heat_history")
    follow_heat_files(spark, os.path.join(data_dir, "heat_feed_files.parquet"), root)
    return heat_history(spark, root)


_HEAT_FIGURE = "CASE WHEN lower(trim(f[{}])) <> 'nan' THEN TRY_CAST(f[{}] AS DOUBLE) END"
_HEAT_TIME = "try_strptime(CASE WHEN regexp_full_match(trim(f[{}]), '[0-9]{{4}}(-[0-9]{{2}}){{2}} [0-9]{{2}}(:[0-9]{{2}}){{2}}') THEN trim(f[{}]) END, '%Y-%m-%d %H:%M:%S')"
HEAT_DEMAND_HISTORY_SQL = (
    "WITH b AS (SELECT site_id, file_name, string_split(replace(ltrim(body, chr(65279)), chr(13), ''), chr(10)) AS l FROM heat_feed_files), "
    "n AS (SELECT site_id, file_name, unnest(l) AS line, generate_subscripts(l, 1) AS i FROM b), "
    "f AS (SELECT site_id, file_name, i, string_split(line, ',') AS f FROM n WHERE i > 1), "
    f"t AS (SELECT *, {_HEAT_TIME.format(1, 1)} AS date, {_HEAT_TIME.format(6, 6)} AS reg_dt FROM f WHERE len(f) = 7) "
    f"SELECT site_id, date, {', '.join(_HEAT_FIGURE.format(i, i) for i in range(2, 6))}, reg_dt, NULLIF(f[7], '') AS quality, file_name FROM t "
    "WHERE date IS NOT NULL AND reg_dt IS NOT NULL QUALIFY ROW_NUMBER() OVER (PARTITION BY site_id, date ORDER BY reg_dt DESC, file_name DESC, i DESC) = 1")
