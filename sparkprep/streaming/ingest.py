"""Streaming ingest of a folder of heat-demand CSV files into search documents.

Files are read line by line by the file stream source (fixed schema, checkpointed), so a file of
any size is shared among tasks. Lines are parsed with the same native expressions as the batch
scan, and each micro-batch writes its documents, NDJSON bulk lines and quarantined lines under
its batch id. A batch that is
replayed after a failure overwrites its own output, so a stop and restart never duplicates
a document, and the final result does not depend on how files were grouped per trigger.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..sources.delimited import BOM, HEAT_COLUMNS, documents_of_lines
from .source import BATCH_BYTES


def ingest_heat_feed(spark: SparkSession, src_dir: str, sink_dir: str, checkpoint_dir: str,
                     max_files_per_trigger: int | None = None, shift_hours: int = -9, index: str = "heat_demand") -> None:
    """Process every file not yet seen in ``src_dir`` and stop (``availableNow``).

    Unless their number is given, the files of a batch are measured by size, so many small ones share it.
    """
    share = {"maxFilesPerTrigger": max_files_per_trigger} if max_files_per_trigger else {"maxBytesPerTrigger": BATCH_BYTES}
    stream = (spark.readStream.format("text").option("pathGlobFilter", "*.csv").options(**share).load(src_dir))
    lines = stream.select(F.element_at(F.split(F.input_file_name(), "/"), -1).alias("file_name"),
                          F.regexp_replace("value", f"^{BOM}|\r$", "").alias("line")).where(F.upper("line") != ",".join(HEAT_COLUMNS))

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        # a file is read in one batch, so a line that it repeats is numbered there
        copy = F.row_number().over(Window.partitionBy("file_name", "line").orderBy("line"))
        place = F.concat_ws(":", "file_name", F.hex(F.xxhash64("line")), copy.cast("string"))
        rows, bad = documents_of_lines(batch.withColumn("doc_id", place), shift_hours, ["doc_id"])
        rows = rows.cache()
        rows.write.mode("overwrite").parquet(f"{sink_dir}/docs/batch={batch_id}")
        action = F.to_json(F.struct(F.struct(F.lit(index).alias("_index"), F.col("doc_id").alias("_id")).alias("index")))
        doc = F.to_json(F.struct(*[F.col(c) for c in rows.columns if c != "doc_id"]))
        rows.select(F.concat_ws("\n", action, doc).alias("value")).write.mode("overwrite").text(f"{sink_dir}/bulk/batch={batch_id}")
        bad.write.mode("overwrite").parquet(f"{sink_dir}/quarantine/batch={batch_id}")
        rows.unpersist()

    q = (lines.writeStream.foreachBatch(write_batch).option("checkpointLocation", checkpoint_dir)
         .trigger(availableNow=True).start())
    q.awaitTermination()


def ingested_documents(spark: SparkSession, sink_dir: str) -> DataFrame:
    """All documents written so far (one row per data line of every ingested file)."""
    return spark.read.parquet(f"{sink_dir}/docs").drop("batch", "doc_id")
