"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sparkprep.session import work_path


def _stars(links: DataFrame, large: bool) -> DataFrame:
    """Link the neighbours of each node (the larger ones only, or the smaller ones and itself) to its least neighbour."""
    near = links.union(links.select("least", "node")) if large else links
    hubs = near.groupBy("node").agg(F.min("least").alias("hub")).withColumn("hub", F.least("hub", "node"))
    met = near.join(hubs, "node")
    if large:
        return met.where("least > node").select(F.col("least").alias("node"), F.col("hub").alias("least")).distinct()
    return met.where("least <> hub").select(F.col("least").alias("node"), F.col("hub").alias("least")).union(hubs.select("node", "hub")).distinct()


def components(links: DataFrame) -> DataFrame:
    """The least member of each node's component, for nodes that have a link.

    ``links`` has two columns of ids; direction, repeats and self-links do not matter.
    Alternating large and small stars turns every component into one star around its least
    member. Each round is written to the shared work folder, so a lost executor costs a
    stage and not the whole run. Returns ``node`` and ``least``.
    """
    spark = links.sparkSession
    a, b = links.columns
    now = links.where(F.col(a) != F.col(b)).select(F.greatest(a, b).alias("node"), F.least(a, b).alias("least")).distinct()
    state = None
    while True:
        path = work_path(spark, "components")
        now.write.parquet(path)
        now = spark.read.parquet(path)
        found = now.agg(F.count("node"), F.sum(F.xxhash64("node", "least").cast("decimal(20,0)"))).first()
        if found == state or not found[0]:
            return now
        state = found
        now = _stars(_stars(now, large=True), large=False)
