"""Hourly figures from a stream of readings that arrive late and are sometimes sent again.

The stream keeps the running figures of each hour and the key of each reading in its state.
Whenever a batch touches an hour, however old, the hour's corrected figures are added to a
table in which the latest version of an hour counts. Totals are added up as decimal numbers,
so neither the batches nor the order of the readings changes a digit.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.columns import value
from .source import BATCH_BYTES, table_stream
from .upserts import add_rows, current_rows

#: Numbers below 10**25 with 12 decimals.
EXACT = "decimal(38,12)"


def hour_of(ts: Column) -> Column:
    """A time without zone cut to its full hour."""
    none = F.lit(0)
    return ts - F.make_dt_interval(none, none, F.minute(ts), F.date_part(F.lit("SECOND"), ts))


def _figures(df: DataFrame, column: str) -> Column:
    v = value(df, column)
    exact = F.when(F.abs(v) < 1e25, v).cast(EXACT)
    total = F.when(F.count(exact) == F.count(v), F.sum(exact).cast("double")).otherwise(F.sum(v))
    return F.struct(F.count(v).alias("n"), F.max(v).alias("hour_max"), F.min(v).alias("hour_min"), total.alias("hour_total"))


def feed_hours(spark: SparkSession, source: str, root: str, key: str, group: str, ts: str, columns: list[str], bytes_per_batch: int = BATCH_BYTES) -> None:
    """Bring the hourly figures below ``root`` up to date with the Parquet table ``source``, and stop.

    Files that an earlier call has read are not read again. ``key`` names a reading: copies of
    it count once over the whole stream, so the state grows with the number of readings (use
    the RocksDB state store for large ones).
    """
    schema = spark.read.parquet(source).schema
    stream = table_stream(spark, source, schema, bytes_per_batch)
    once = stream.select(key, group, ts, *columns).dropDuplicates([key])
    hours = once.groupBy(group, hour_of(F.col(ts)).alias("hour")).agg(*[_figures(once, c).alias(c) for c in columns])

    def correct(batch: DataFrame, number: int) -> None:
        cells = F.array(*[F.struct(F.lit(c).alias("column"), F.col(c).alias("f")) for c in columns])
        add_rows(batch.select(group, "hour", F.inline(cells)).select(group, "hour", "column", "f.*", F.lit(number).alias("version")), root, number)

    writer = hours.writeStream.outputMode("update").foreachBatch(correct).option("checkpointLocation", f"{root}/checkpoint")
    writer.trigger(availableNow=True).start().awaitTermination()


def hourly_figures(spark: SparkSession, root: str, group: str) -> DataFrame:
    """The figures of every hour as they stand: ``n`` values, their mean, maximum, minimum and total."""
    rows = current_rows(spark, root, [group, "hour", "column"], ["version"])
    return rows.select(group, "hour", "column", "n", F.try_divide("hour_total", "n").alias("hour_mean"), "hour_max", "hour_min", "hour_total")
