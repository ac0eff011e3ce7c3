"""What the text jobs share: which rows may teach a model, and bounded samples of them."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

FOLDS = 5


def is_held_out(key: Column) -> Column:
    """True for the fifth of all keys that no model may learn from."""
    return F.coalesce(F.crc32(key.cast("string").cast("binary")) % FOLDS == 0, F.lit(False))


def thin_out(rows: DataFrame, stratum: str, key: str, about: int) -> DataFrame:
    """About ``about`` rows of each stratum (all, where there are fewer), chosen by a hash of the key.

    The choice depends on the keys alone, so it repeats whatever the partitioning. Rows
    whose stratum is null are left out. Strata are the classes of a model, so their few sizes
    go to every task and the rows stay where they are.
    """
    sizes = rows.groupBy(stratum).agg((F.lit(about) / F.count(F.lit(1))).alias("_share"))
    place = F.pmod(F.xxhash64(F.col(key), F.lit("sample")), F.lit(1 << 30)) / (1 << 30)
    return rows.join(F.broadcast(sizes), stratum).where(place < F.col("_share")).drop("_share")


def unused(table: DataFrame, name: str) -> str:
    """A column name that the table does not have yet."""
    taken = {c.lower() for c in table.columns}
    while name.lower() in taken:
        name += "_"
    return name
