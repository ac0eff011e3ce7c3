"""Sinks: prepared stages partitioned by strategy, features and labels apart, and
newline-delimited JSON documents with stable ids for bulk loading into a search index."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def stage_sink(df: DataFrame, root: str, stage: str, strategy: str | None = None, fmt: str = "parquet") -> str:
    """Write one preparation stage (``draft``, ``imputed``, ``trans``, ``scaled``...).

    Variants, told apart by ``strategy`` or by a column of that name, go below
    ``{root}/{stage}/strategy=...``, so a reader prunes partitions by strategy.
    Writing a variant again replaces it and leaves the others.
    """
    path = f"{root}/{stage}"
    out = df if strategy is None else df.withColumn("strategy", F.lit(strategy))
    variants = "strategy" in out.columns
    w = out.write.mode("overwrite").option("partitionOverwriteMode", "dynamic" if variants else "static")
    if variants:
        w = w.partitionBy("strategy")
    if fmt == "csv":
        w.option("header", True).csv(path)
    else:
        w.parquet(path)
    return path


def xy_export(df: DataFrame, target: str, id_cols: list[str], root: str, split_col: str = "split") -> DataFrame:
    """Write features (all but the target) and labels apart, both partitioned by split and
    keeping the ids; return the labels as written."""
    feats = df.drop(target)
    labels = df.select(*id_cols, split_col, target)
    feats.write.mode("overwrite").partitionBy(split_col).parquet(f"{root}/features")
    labels.write.mode("overwrite").partitionBy(split_col).parquet(f"{root}/labels")
    spark = df.sparkSession
    return spark.read.parquet(f"{root}/labels").select(*id_cols, split_col, target)


def to_documents(df: DataFrame, id_col: str, date_formats: dict[str, str] | None = None, lower: bool = True) -> DataFrame:
    """One JSON object per row (null fields left out) with its id; names lower-cased."""
    date_formats = date_formats or {}
    fields = []
    for c in df.columns:
        v = F.date_format(F.col(c), date_formats[c]) if c in date_formats else F.col(c)
        fields.append(v.alias(c.lower() if lower else c))
    return df.select(F.col(id_col).alias("doc_id"), F.to_json(F.struct(*fields), {"ignoreNullFields": "true"}).alias("doc"))


def document_sink(docs: DataFrame, path: str, index: str) -> str:
    """Bulk NDJSON: an action line with the document id, then the document, per row.

    Ids make a re-run idempotent: the index overwrites documents with the same id.
    """
    action = F.to_json(F.struct(F.struct(F.lit(index).alias("_index"), F.col("doc_id").cast("string").alias("_id")).alias("index")))
    lines = docs.select(F.concat_ws("\n", action, F.col("doc")).alias("value"))
    lines.write.mode("overwrite").text(path)
    return path
