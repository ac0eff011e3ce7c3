"""Document fingerprints that follow edit distance: Order MinHash with Spark's own functions.

A text's k-mers of words are numbered by occurrence, so that repeats count. The k-mers with
the smallest hashes are selected and put back into text order, and each run of neighbours
among them is hashed. Texts share such tuples only where they share the same words in the
same order, so moving or replacing a part costs as much likeness as its size.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sparkprep.session import read_table

#: A k-mer's place takes the low bits of a long, the hash the others.
PLACE_BITS = 24
PLACE = (1 << PLACE_BITS) - 1
#: A word of up to 8 characters, or 8 characters from any place in a longer run; the end of a run is skipped at once.
PIECE = r"(?=(\S{8}|(?<!\S)\S{1,7}(?!\S)))\S(?:\S{0,7}+(?!\S))?"


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body`` of a value that is computed once, however often the body names it."""
    return F.transform(F.array(value), body)[0]


def hash_part(packed: Column) -> Column:
    return F.shiftrightunsigned(packed, PLACE_BITS)


def packed(digest: Column, place: Column) -> Column:
    return F.shiftleft(digest, PLACE_BITS).bitwiseOR(place.cast("long").bitwiseAND(F.lit(PLACE)))


def numbered(kmers: Column) -> Column:
    """Give each repeat of a k-mer a hash of its own; ``kmers`` are packed and sorted, so repeats lie together."""

    def is_first(i: Column) -> Column:
        return (i == 0) | (hash_part(F.get(kmers, i)) != hash_part(F.get(kmers, i - 1)))

    def number(starts: Column) -> Column:
        def repeats(start: Column, run: Column) -> Column:
            stop = F.coalesce(F.get(starts, run + 1), F.size(kmers)) - 1
            return F.transform(F.sequence(start, stop), lambda i: packed(F.xxhash64(hash_part(F.get(kmers, i)), i - start), F.get(kmers, i)))

        return F.flatten(F.transform(starts, repeats))

    return let(F.filter(F.sequence(F.lit(0), F.size(kmers) - 1), is_first), number)


def order_minhash(text: Column, k: int = 2, selected: int = 48, together: int = 2) -> Column:
    """Fingerprint of a text: an ascending array of distinct tuple hashes; empty without any word.

    A longer run than 8 characters counts as all of its overlapping pieces of 8, so that an
    edit changes only the pieces around it, in scripts without spaces too.
    A text with fewer than ``k`` words is one k-mer, one with fewer than ``together`` k-mers
    one tuple. Equal texts have equal fingerprints.
    """

    def kmers(words: Column) -> Column:
        at = F.sequence(F.lit(0), F.greatest(F.size(words) - k, F.lit(0)))
        return F.sort_array(F.transform(at, lambda i: packed(F.xxhash64(*(F.get(words, i + j) for j in range(k))), i)))

    def tuples(chosen: Column) -> Column:
        at = F.sequence(F.lit(0), F.greatest(F.size(chosen) - together, F.lit(0)))
        return F.transform(at, lambda i: F.xxhash64(*(F.get(chosen, i + j).bitwiseAND(F.lit((1 << 40) - 1)) for j in range(together))).bitwiseAND(F.lit((1 << 32) - 1)))

    def in_text_order(least: Column) -> Column:
        return F.sort_array(F.transform(least, lambda x: F.shiftleft(x.bitwiseAND(F.lit(PLACE)), 64 - PLACE_BITS).bitwiseOR(hash_part(x))))

    words = F.regexp_extract_all(text, F.lit(PIECE), F.lit(1))
    least = F.slice(F.sort_array(let(let(words, kmers), numbered)), 1, selected)
    return F.when(text.rlike(r"\S"), F.array_sort(F.array_distinct(let(in_text_order(least), tuples)))).otherwise(F.array().cast("array<bigint>"))


def likeness(a: Column, b: Column) -> Column:
    """Shared part of two fingerprints, 0 to 1; two empty ones are alike."""
    return F.coalesce(F.try_divide(F.size(F.array_intersect(a, b)), F.size(F.array_union(a, b))), F.lit(1.0))


def as_text(fingerprint: Column) -> Column:
    return F.concat_ws("", F.transform(fingerprint, lambda x: F.lpad(F.lower(F.hex(x)), 8, "0")))


def with_next(rows: DataFrame, key: str, carried: list[str]) -> DataFrame:
    """Add ``next_<name>`` of the row that follows by ascending key; the last row is followed by the first.

    Rows are dealt to ranges of the key and put in order within each. The first row of a
    range is copied to the end of the range before it, so no task sees more than its range.
    Null keys come first; rows that repeat a key follow each other by what they carry.
    """
    spark = rows.sparkSession
    at = F.coalesce(F.col(key), F.lit(-(1 << 63)))
    steps = 128
    fine = max(1, 4 * int(spark.conf.get("spark.sql.shuffle.partitions")) // steps)
    edges = rows.select(F.percentile_approx(at, F.array(*(F.lit(i / steps) for i in range(steps))), 10_000)).first()[0] or [0]
    edges = sorted(set(edges))

    def range_of(x: Column) -> Column:
        """Between two edges, which hold about as many rows each, ranges are equally wide."""
        step = F.size(F.filter(F.array(*map(F.lit, edges)), lambda e: e <= x))
        low, high = F.get(F.array(*map(F.lit, edges)), step - 1), F.get(F.array(*map(F.lit, edges)), step)
        part = F.try_divide((x - low).cast("double") * fine, (high - low).cast("double")).cast("int")
        return step * fine + F.coalesce(F.when(step > 0, F.least(part, F.lit(fine - 1))), F.lit(0))

    placed = rows.withColumn("_at", at).withColumn("_range", range_of(F.col("_at")))
    every = Window.orderBy("_range")  # over one row a range, whose number the settings bound
    firsts = placed.groupBy("_range").agg(F.min("_at").alias("_first")).select("_first", F.coalesce(F.lag("_range").over(every), F.max("_range").over(every.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing))).alias("_before"))
    copied = placed.join(F.broadcast(firsts), F.col("_at") == F.col("_first"), "left")
    own = F.struct(F.lit(False).alias("_copy"), F.col("_range").alias("_group"))
    copy = F.struct(F.lit(True).alias("_copy"), F.col("_before").alias("_group"))
    dealt = copied.select(key, "_at", *carried, F.inline(F.when(F.col("_before").isNull(), F.array(own)).otherwise(F.array(own, copy))))
    order = Window.partitionBy("_group").orderBy("_copy", "_at", *carried)
    return dealt.select(key, *carried, "_copy", *(F.lead(c).over(order).alias(f"next_{c}") for c in carried)).where(~F.col("_copy")).drop("_copy")


def document_fingerprints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprint every document and an edited version, whose last quarter comes from the next document."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    marked = with_next(docs.withColumn("mark", order_minhash(F.col("text"))), "doc_id", ["text", "mark"])
    size = F.char_length("text")
    replaced = F.floor(size / 4).cast("int")
    edited = marked.withColumn("edited", F.concat(F.left(F.col("text"), size - replaced), F.left(F.col("next_text"), replaced)))
    found = edited.select("doc_id", size.cast("long").alias("n_chars"), F.sha2("edited", 256).alias("edited_sha256"), "mark", "next_mark", order_minhash(F.col("edited")).alias("edited_mark"))
    return found.select(
        "doc_id", "n_chars", "edited_sha256",
        as_text(F.col("mark")).alias("fingerprint"), as_text(F.col("edited_mark")).alias("edited_fingerprint"),
        likeness(F.col("mark"), F.col("edited_mark")).alias("near_edited"), likeness(F.col("mark"), F.col("next_mark")).alias("near_next"),
    )
