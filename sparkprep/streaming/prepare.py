"""A fitted preparation applied to readings arriving as a stream.

The fill and scaling statistics are fitted once on the batch table, saved as a Spark ML
``PipelineModel`` and reloaded; because the fitted stages are plain projections they apply
unchanged to a streaming DataFrame. Re-sent copies are dropped by key over the whole stream
(streaming deduplication keeps every key seen in the checkpointed state store; use the
RocksDB state store provider for large key counts). The file sink and the checkpoint make a
restart add nothing that was already written.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.sql import DataFrame, SparkSession

from ..operators.stages import MinMaxScale, NumericFill
from .source import BATCH_BYTES, table_stream


def fit_and_save(batch: DataFrame, cols: list[str], key: str, model_path: str) -> PipelineModel:
    """Median fill then min-max scaling, fitted with each key counted once, saved."""
    fitted = Pipeline(stages=[NumericFill(inputCols=cols, strategy="median"), MinMaxScale(inputCols=cols)]).fit(
        batch.dropDuplicates([key]))
    fitted.write().overwrite().save(model_path)
    return fitted


def stream_prepare(spark: SparkSession, source: str, schema, model_path: str, keep: list[str],
                   key: str, sink_dir: str, checkpoint_dir: str, bytes_per_batch: int = BATCH_BYTES) -> None:
    """Apply the saved model to every new file of the table ``source`` and stop (``availableNow``)."""
    model = PipelineModel.load(model_path)
    stream = table_stream(spark, source, schema, bytes_per_batch)
    cols = model.stages[0].getInputCols()
    prepared = model.transform(stream.select(key, *keep, *cols)).dropDuplicates([key])
    q = (prepared.writeStream.format("parquet").option("path", sink_dir).option("checkpointLocation", checkpoint_dir)
         .outputMode("append").trigger(availableNow=True).start())
    q.awaitTermination()
