"""Shared pieces of the table jobs: table access and output folders."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ..session import read_table, work_path

__all__ = ["read_table", "work_path", "table"]


def table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return read_table(spark, data_dir, name)
