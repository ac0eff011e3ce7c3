"""File catalogues from file contents: the kind of each file from its leading bytes and
text shape (never its extension), and image header metadata.

Files are a table with a binary ``content`` column: Spark's ``binaryFile`` source gives one
for a folder (``read_binary_files``), and a file-drop table can be used directly. All tests
are native expressions over the bytes, so catalogues scale with the number of files.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F


def read_binary_files(spark: SparkSession, path: str, pattern: str = "*") -> DataFrame:
    """(file_name, modified_at, content) for every file of a folder."""
    df = spark.read.format("binaryFile").option("pathGlobFilter", pattern).load(path)
    return df.select(F.element_at(F.split("path", "/"), -1).alias("file_name"),
                     F.col("modificationTime").cast("timestamp_ntz").alias("modified_at"), "content")


def _hex(content: Column, start: int, length: int) -> Column:
    """Upper-case hex of ``length`` bytes from 1-based ``start``."""
    return F.hex(F.substring(content, start, length))


def _count(s: Column, ch: str) -> Column:
    return F.size(F.split(s, ch, -1)) - 1


def text_kind(content: Column) -> Column:
    """``csv`` when the first five non-empty lines hold the same positive number of commas or
    of semicolons (at least two lines), ``txt`` for other valid UTF-8 text without NUL."""
    text = F.decode(content, "UTF-8")
    is_text = F.is_valid_utf8(content) & (F.instr(text, "\u0000") == 0) & (F.length(content) > 0)
    lines = F.filter(F.transform(F.split(text, "\n"), lambda l: F.regexp_replace(l, "\r$", "")), lambda l: l != "")
    head = F.slice(lines, 1, 5)

    def same_positive(ch: str) -> Column:
        first = _count(head[0], ch)
        return (first > 0) & F.forall(head, lambda l: _count(l, ch) == first)

    csv = (F.size(lines) >= 2) & (same_positive(",") | same_positive(";"))
    return F.when(is_text & csv, F.lit("csv")).when(is_text, F.lit("txt"))


def file_kind(content: Column) -> Column:
    """Image, audio, video, csv or txt from the content; null for anything else."""
    h8 = _hex(content, 1, 8)
    image = h8.startswith("89504E470D0A1A0A") | _hex(content, 1, 3).startswith("FFD8FF") | \
        F.substring(content, 1, 6).isin(F.lit(b"GIF87a"), F.lit(b"GIF89a"))
    riff = _hex(content, 1, 4) == "52494646"
    audio = (riff & (_hex(content, 9, 4) == "57415645")) | (_hex(content, 1, 3) == "494433") | \
        (_hex(content, 1, 4) == "664C6143") | (_hex(content, 1, 4) == "4F676753")
    video = (_hex(content, 5, 4) == "66747970") | (riff & (_hex(content, 9, 3) == "415649"))
    return (F.when(image, F.lit("image")).when(audio, F.lit("audio")).when(video, F.lit("video"))
            .otherwise(text_kind(content)))


def file_catalog(files: DataFrame, id_col: str = "file_id") -> DataFrame:
    """Kind, size in megabytes (one decimal, half-even) and file time of every file."""
    return files.select(id_col, "file_name", file_kind(F.col("content")).alias("kind"),
                        F.bround(F.length("content") / F.lit(1048576.0), 1).alias("size_mb"), "modified_at")


PNG_MODES = {0: "L", 2: "RGB", 3: "P", 4: "LA", 6: "RGBA"}  # PNG colour type -> colour mode


def _be_int(content: Column, start: int) -> Column:
    return F.conv(_hex(content, start, 4), 16, 10).cast("bigint")


def image_metadata(files: DataFrame, id_col: str = "file_id") -> DataFrame:
    """Width, height, format and colour mode of every PNG whose header is valid."""
    c = F.col("content")
    width, height = _be_int(c, 17), _be_int(c, 21)
    ctype = F.conv(_hex(c, 26, 1), 16, 10).cast("int")
    modes = F.create_map(*[x for k, v in PNG_MODES.items() for x in (F.lit(k), F.lit(v))])
    ok = ((_hex(c, 1, 8) == "89504E470D0A1A0A") & (F.length(c) >= 33) & (_hex(c, 9, 8) == "0000000D49484452")
          & (width > 0) & (height > 0) & (width < 2 ** 31) & (height < 2 ** 31) & modes[ctype].isNotNull())
    return files.filter(ok).select(id_col, "file_name", width.cast("int").alias("width"), height.cast("int").alias("height"),
                                   F.lit("PNG").alias("format"), modes[ctype].alias("mode"))
