"""Column expressions that convert dump text to typed values.

Each converter returns a pair ``(value, failed)``: the converted value (null
when the input is null or fails) and a boolean that is true only when a
non-null input could not be converted. Everything is a built-in Spark
expression, so conversion stays inside whole-stage code generation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Optional sign and decimal digits; leading zeros allowed ('010' is 10).
_DECIMAL_INTEGER = r"^[+-]?[0-9]+\z"

# ISO-8601 date-time: date, 'T', time with optional fraction, optional zone.
_ISO_DATETIME = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}(:[0-9]{2}(\.[0-9]+)?)?(Z|[+-][0-9]{2}:[0-9]{2})?\z"
_HAS_ZONE = r"(Z|[+-][0-9]{2}:[0-9]{2})\z"

# Accepted boolean words, compared case-insensitively and untrimmed.
TRUE_WORDS = ("true", "yes")
FALSE_WORDS = ("false", "no")


def to_long(c: Column) -> tuple[Column, Column]:
    """Decimal integer text to bigint after trimming spaces.

    Hex, underscores, fractions, empty text and values beyond 64 bits fail.
    """
    trimmed = F.trim(c)
    ok = trimmed.rlike(_DECIMAL_INTEGER)
    value = F.when(ok, trimmed.try_cast("bigint"))
    failed = c.isNotNull() & value.isNull()
    return value, failed


def to_bool(c: Column) -> tuple[Column, Column]:
    """'true'/'yes' and 'false'/'no' in any case; anything else fails."""
    low = F.lower(c)
    value = F.when(low.isin(*TRUE_WORDS), F.lit(True)).when(low.isin(*FALSE_WORDS), F.lit(False))
    failed = c.isNotNull() & value.isNull()
    return value, failed


def to_timestamp_utc(c: Column) -> tuple[Column, Column]:
    """ISO-8601 date-time text to a timestamp, UTC when it has no zone.

    The fraction is kept. Free-form dates and date-only text fail. The zone
    is made explicit before casting, so the session time zone never matters.
    """
    ok = c.rlike(_ISO_DATETIME)
    zoned = F.when(c.rlike(_HAS_ZONE), c).otherwise(F.concat(c, F.lit("Z")))
    value = F.when(ok, zoned.try_cast("timestamp"))
    failed = c.isNotNull() & value.isNull()
    return value, failed


def whole_seconds(ts: Column) -> Column:
    """Drop the sub-second part of a timestamp (towards the past)."""
    return F.timestamp_seconds(F.unix_seconds(ts))


def utc_wall_clock(ts: Column) -> Column:
    """The UTC wall-clock time of a timestamp, as a zoneless timestamp."""
    epoch = F.lit("1970-01-01 00:00:00").cast("timestamp_ntz")
    return F.timestamp_add("MICROSECOND", F.unix_micros(ts), epoch)


def fits_int32(c: Column) -> Column:
    """True when a bigint is null or inside the signed 32-bit range."""
    return c.isNull() | c.between(-2147483648, 2147483647)


def leading_number(name: Column) -> Column:
    """Leading digits of a file name as int, 0 when the name has none."""
    digits = F.regexp_extract(name, r"^([0-9]+)", 1)
    return F.coalesce(F.when(digits != "", digits).try_cast("int"), F.lit(0))


def file_name(path: Column) -> Column:
    """Last component of a slash-separated path."""
    return F.regexp_extract(path, r"([^/]*)$", 1)


def folder_of(path: Column) -> Column:
    """A path up to and including its last '/'."""
    return F.regexp_extract(path, r"^(.*/)", 1)


def unescaped(text: Column) -> Column:
    """``%XX`` escapes resolved; text that has none or a broken one stays."""
    return F.coalesce(F.try_url_decode(F.replace(text, F.lit("+"), F.lit("%2B"))), text)


def zwi_file_name(file_no: Column) -> Column:
    """Seven-digit zero-padded block number plus '.zwi'."""
    return F.format_string("%07d.zwi", file_no)


def utf8_length(c: Column) -> Column:
    """Length of a string in UTF-8 bytes."""
    return F.octet_length(c)
