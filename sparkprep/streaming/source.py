"""The files that a Parquet table gains, as a stream.

A batch has costs of its own, above all one task for each part of the state. So batches are
measured by the size of their files: many small files share one, and their number grows with
the data, not with the number of files.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

BATCH_BYTES = 256 << 20


def table_stream(spark: SparkSession, source: str, schema: StructType, bytes_per_batch: int = BATCH_BYTES) -> DataFrame:
    """Rows of the table's files in the order in which they came; a larger file is a batch of its own."""
    only = f"{source[:-1]}[{source[-1]}]"  # as a pattern, a table may be one file as well as a folder
    return spark.readStream.schema(schema).option("maxBytesPerTrigger", bytes_per_batch).parquet(only)
