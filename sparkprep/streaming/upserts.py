"""Tables whose rows later batches correct.

Rows have a key, and of several with the same key the one of the greatest version counts. A
batch only adds files: loading it again, or restarting half-way, changes nothing, and nothing
that a reader may be using is rewritten. ``fold_rows`` keeps the number of rows to compare small.
"""

from __future__ import annotations

from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..session import file_system_of


def newest(rows: DataFrame, keys: list[str], version: list[str]) -> DataFrame:
    """The row of the greatest version for each key, as a whole."""
    rest = [c for c in rows.columns if c not in keys]
    best = F.max_by(F.struct(*rest), F.struct(*version))
    return rows.groupBy(*keys).agg(best.alias("_best")).select(*keys, "_best.*").select(*rows.columns)


def add_rows(rows: DataFrame, root: str, batch: int) -> None:
    """Add the rows of one batch; batches are numbered in the order of loading."""
    rows.write.mode("append").parquet(f"{root}/rows/batch={batch}")


def _folded(root: str) -> int:
    """The last batch that is already folded, or -1."""
    system, path = file_system_of(root)
    found = system.get_file_info(fs.FileSelector(f"{path}/folded", allow_not_found=True))
    done = [f.base_name for f in found if system.get_file_info(f"{f.path}/_SUCCESS").type == fs.FileType.File]
    return max((int(name.removeprefix("upto-")) for name in done), default=-1)


def current_rows(spark: SparkSession, root: str, keys: list[str], version: list[str]) -> DataFrame:
    """One row for each key: the newest of all batches."""
    upto = _folded(root)
    rows = spark.read.parquet(f"{root}/rows").where(F.col("batch") > upto).drop("batch")
    if upto >= 0:
        rows = rows.unionByName(spark.read.parquet(f"{root}/folded/upto-{upto}"))
    return newest(rows, keys, version)


def fold_rows(spark: SparkSession, root: str, keys: list[str], version: list[str]) -> None:
    """Write the newest rows of all batches so far in one place, from which later reads start.

    Call it between batches. Older files stay where they are, for readers that still use them.
    """
    last = spark.read.parquet(f"{root}/rows").agg(F.max("batch")).first()[0]
    if last is not None and last > _folded(root):
        current_rows(spark, root, keys, version).write.parquet(f"{root}/folded/upto-{last}")
