"""Column expressions shared by the operators. All are native Spark expressions (no Python
per row), so they stay inside whole-stage code generation."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

NUMERIC_TYPES = (T.ByteType, T.ShortType, T.IntegerType, T.LongType, T.FloatType, T.DoubleType, T.DecimalType, T.BooleanType)


def is_numeric(dtype: T.DataType) -> bool:
    return isinstance(dtype, NUMERIC_TYPES)


def is_floating(dtype: T.DataType) -> bool:
    return isinstance(dtype, (T.FloatType, T.DoubleType))


def value(df: DataFrame, col: str) -> Column:
    """A numeric column as double, NaN turned into null."""
    dtype = df.schema[col].dataType
    c = F.col(col)
    if isinstance(dtype, T.BooleanType):
        return c.cast("int").cast("double")
    if is_floating(dtype):
        return F.nanvl(c.cast("double"), F.lit(None).cast("double"))
    return c.cast("double")


def is_missing(df: DataFrame, col: str) -> Column:
    """Null, or NaN for floating columns."""
    c = F.col(col)
    if is_floating(df.schema[col].dataType):
        return c.isNull() | F.isnan(c)
    return c.isNull()


def strip(c: Column) -> Column:
    """Text without white space of any kind at its ends."""
    return F.regexp_replace(c, r"^\s+|\s+$", "")


def parse_radix(c: Column) -> Column:
    """Binary (0b), hexadecimal (0x) or decimal text to a signed 64-bit integer.

    Trimmed and lower-cased first; a sign, point, bad digit, empty text or a value outside
    the signed 64-bit range gives null. Leading zeros are dropped before the length checks
    that keep ``conv`` from overflowing.
    """
    t = F.lower(strip(c))
    bin_digits = F.regexp_replace(F.substring(t, 3, 1 << 20), "^0+", "")
    hex_digits = F.regexp_replace(F.substring(t, 3, 1 << 20), "^0+", "")
    dec_digits = F.regexp_replace(t, "^0+", "")

    def from_base(digits: Column, base: int) -> Column:
        d = F.when(digits == "", F.lit("0")).otherwise(digits)
        return F.conv(d, base, 10).cast("decimal(20,0)")

    max_long = F.lit(9223372036854775807).cast("decimal(20,0)")
    as_bin = F.when(F.length(bin_digits) <= 63, from_base(bin_digits, 2))
    as_hex = F.when(F.length(hex_digits) <= 16, from_base(hex_digits, 16))
    as_dec = F.when(F.length(dec_digits) <= 19, F.when(dec_digits == "", F.lit("0")).otherwise(dec_digits).cast("decimal(20,0)"))
    parsed = (
        F.when(t.rlike("^0b[01]+$"), as_bin)
        .when(t.rlike("^0x[0-9a-f]+$"), as_hex)
        .when(t.rlike("^[0-9]+$"), as_dec)
    )
    return F.when(parsed <= max_long, parsed.cast("bigint"))


def first_number(c: Column) -> Column:
    """The first run of ASCII digits as a double, null when there is none."""
    digits = F.regexp_extract(c, "[0-9]+", 0)
    return F.when(digits != "", digits.cast("double"))


def text_slice(c: Column, start: int, end: int) -> Column:
    """Zero-based character slice ``[start:end]`` of the text as stored."""
    return F.substring(c, start + 1, max(end - start, 0))


def parse_timestamp(c: Column, formats: list[str]) -> Column:
    """Trimmed text to TIMESTAMP_NTZ, the first matching format winning; null otherwise."""
    t = strip(c)
    # Read and written back in UTC, so that no hour is missing or doubled in the session's zone.
    found = F.coalesce(*[F.try_to_timestamp(F.concat(t, F.lit(" UTC")), F.lit(f"{fmt} VV")) for fmt in formats])
    seconds = (F.unix_micros(found) / 1_000_000).cast("decimal(18,6)")
    zero = F.lit(0)
    return F.lit("1970-01-01 00:00:00").cast("timestamp_ntz") + F.make_dt_interval(zero, zero, zero, seconds)


_HMS = r"^([0-9]{1,2}):([0-9]{2}):([0-9]{2})$"
_AMPM = r"^([0-9]{1,2}):([0-9]{2}) ([AaPp][Mm])$"


def time_seconds(c: Column, short: bool = False) -> Column:
    """Time-of-day text (``H:mm:ss`` 24-hour or ``h:mm AM/PM``) to seconds since midnight.

    With ``short``, 24-hour times without seconds (``H:mm``) are read too.
    """
    t = F.trim(c)
    if short:
        t = F.when(t.rlike("^[0-9]{1,2}:[0-9]{2}$"), F.concat(t, F.lit(":00"))).otherwise(t)
    h24 = F.regexp_extract(t, _HMS, 1).cast("int")
    m24 = F.regexp_extract(t, _HMS, 2).cast("int")
    s24 = F.regexp_extract(t, _HMS, 3).cast("int")
    ok24 = t.rlike(_HMS) & (h24 < 24) & (m24 < 60) & (s24 < 60)
    h12 = F.regexp_extract(t, _AMPM, 1).cast("int")
    m12 = F.regexp_extract(t, _AMPM, 2).cast("int")
    pm = F.lower(F.regexp_extract(t, _AMPM, 3)) == "pm"
    ok12 = t.rlike(_AMPM) & (h12 >= 1) & (h12 <= 12) & (m12 < 60)
    hour12 = F.when(h12 == 12, F.lit(0)).otherwise(h12) + F.when(pm, F.lit(12)).otherwise(F.lit(0))
    return (
        F.when(ok24, h24 * 3600 + m24 * 60 + s24)
        .when(ok12, hour12 * 3600 + m12 * 60)
        .cast("double")
    )


def time_of_day(c: Column) -> Column:
    """``H:mm`` or ``H:mm:ss`` text, 24-hour or with AM or PM, to seconds since midnight; null if impossible."""
    t, pattern = strip(c), r"^([0-9]{1,2}):([0-9]{2})(?::([0-9]{2}))? ?([AaPp][Mm])?$"
    hour, minute, second = (F.coalesce(F.regexp_extract(t, pattern, i).try_cast("int"), F.lit(0)) for i in (1, 2, 3))
    half = F.lower(F.regexp_extract(t, pattern, 4))
    clock = F.when(half == "", F.when(hour < 24, hour)).when((hour >= 1) & (hour <= 12), hour % 12 + F.when(half == "pm", 12).otherwise(0))
    return F.when(t.rlike(pattern) & (minute < 60) & (second < 60), clock * 3600 + minute * 60 + second).cast("double")


def seconds_of_day(ts: Column) -> Column:
    """Seconds since midnight of a timestamp, with its fraction, as a double."""
    return (F.hour(ts) * 3600 + F.minute(ts) * 60).cast("double") + F.date_part(F.lit("SECOND"), ts).cast("double")


DATE_FEATURES = ("year", "month", "day", "dayofweek", "quarter", "dayofyear", "weekofyear",
                 "is_month_start", "is_month_end", "time_seconds")


def date_feature(ts: Column, feature: str) -> Column:
    """One calendar feature of a date or timestamp (Monday is day 0; ISO weeks)."""
    if feature == "year":
        return F.year(ts)
    if feature == "month":
        return F.month(ts)
    if feature == "day":
        return F.dayofmonth(ts)
    if feature == "dayofweek":
        return F.weekday(ts)
    if feature == "quarter":
        return F.quarter(ts)
    if feature == "dayofyear":
        return F.dayofyear(ts)
    if feature == "weekofyear":
        return F.weekofyear(ts)
    if feature == "is_month_start":
        return (F.dayofmonth(ts) == 1).cast("int")
    if feature == "is_month_end":
        return (F.to_date(ts) == F.last_day(ts)).cast("int")
    if feature == "time_seconds":
        return seconds_of_day(ts)
    raise ValueError(f"unknown date feature: {feature}")


def shift_iso_text(ts: Column, hours: int) -> Column:
    """Timestamp shifted by whole hours, as ``yyyy-MM-dd'T'HH:mm:ss.SSS`` text (no zone)."""
    shifted = ts + F.make_dt_interval(F.lit(0), F.lit(int(hours)), F.lit(0), F.lit(0))
    text = shifted.cast("timestamp_ntz").cast("string")
    return F.concat(F.substring(text, 1, 10), F.lit("T"), F.substring(text, 12, 8), F.lit("."), F.rpad(F.substring(text, 21, 3), 3, "0"))
