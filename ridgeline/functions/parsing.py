"""Lenient parsing of text into typed columns, and JSON message decoding.

All functions return native Spark column expressions, so they run inside
whole-stage code generation and never leave the JVM.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

DAY_FIRST_DATE = "dd/MM/yyyy"
MESSAGE_TIME = "yyyy-MM-dd'T'HH:mm:ss"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_number(c: Column | str) -> Column:
    """The double a text spells after trimming spaces; anything else is NULL.

    Empty text, ``n/a``, ``-`` and decimal commas all give NULL instead of an
    error, so one bad cell never fails a load under ANSI mode.
    """
    return F.trim(_col(c)).try_cast(T.DoubleType())


def parse_day_first_date(c: Column | str, pattern: str = DAY_FIRST_DATE) -> Column:
    """Date from ``dd/MM/yyyy`` text after trimming; NULL when it does not parse."""
    return F.try_to_date(F.trim(_col(c)), pattern)


def blank_to_null(c: Column | str) -> Column:
    """NULL for NULL, empty or all-space text; the text unchanged otherwise."""
    c = _col(c)
    return F.when(F.trim(c) == "", F.lit(None)).otherwise(c)


def utc_day(c: Column | str) -> Column:
    """Calendar day of an instant in UTC, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_seconds(_col(c)) / F.lit(86400)).cast("int"))


def utc_floor(c: Column | str, seconds: int) -> Column:
    """An instant rounded down to a multiple of ``seconds`` since the epoch (UTC hour, minute)."""
    return F.timestamp_seconds(F.floor(F.unix_seconds(_col(c)) / F.lit(seconds)) * F.lit(seconds))


def format_day_first(c: Column | str) -> Column:
    """Timestamp as ``dd/MM/yyyy HH:mm:ss`` text."""
    return F.date_format(_col(c), "dd/MM/yyyy HH:mm:ss")


# Declared payload schemas of the three topics.
TICK_SCHEMA = T.StructType([
    T.StructField("rowkey", T.StringType()),
    T.StructField("ticker", T.StringType()),
    T.StructField("timeissued", T.TimestampType()),
    T.StructField("price", T.FloatType()),
])

CONTROL_SCHEMA = T.StructType([
    T.StructField("uuid", T.StringType()),
    T.StructField("timeissued", T.TimestampType()),
    T.StructField("queue", T.StringType()),
    T.StructField("status", T.StringType()),
])

TEMPERATURE_SCHEMA = T.StructType([
    T.StructField("rowkey", T.StringType()),
    T.StructField("timestamp", T.TimestampType()),
    T.StructField("temperature", T.IntegerType()),
])

CORRUPT = "_corrupt_record"
# Quoted spellings a JSON float parser would otherwise accept as numbers.
_SPECIAL_FLOAT_TEXT = ("NaN", "Infinity", "+Infinity", "-Infinity", "INF", "+INF", "-INF")


def _json_options(time_format: str) -> dict[str, str]:
    return {
        "timestampFormat": time_format,
        "timeZone": "UTC",
        "allowNonNumericNumbers": "true",
        "columnNameOfCorruptRecord": CORRUPT,
        "mode": "PERMISSIVE",
    }


def decode_json(value: Column, schema: T.StructType,
                time_format: str = MESSAGE_TIME) -> Column:
    """Struct of the declared fields plus ``corrupt``.

    A field that is missing, null or of the wrong type is NULL on its own; a
    value that is not valid JSON makes every field NULL and puts its text in
    ``corrupt``.  Validity is judged by a second parse in which every field is
    text, since a typed parse also flags records that merely hold a mistyped
    field.
    """
    text = value.cast("string")
    fields = [f for f in schema.fields if f.name != CORRUPT]
    typed_schema = T.StructType(fields + [T.StructField(CORRUPT, T.StringType())])
    loose_schema = T.StructType([T.StructField(f.name, T.StringType()) for f in fields]
                                + [T.StructField(CORRUPT, T.StringType())])
    typed = F.from_json(text, typed_schema, _json_options(time_format))
    loose = F.from_json(text, loose_schema, _json_options(time_format))
    bad = loose.getField(CORRUPT).isNotNull() | (text.isNotNull() & loose.isNull())
    out = []
    for f in fields:
        value = typed.getField(f.name)
        if isinstance(f.dataType, (T.FloatType, T.DoubleType)):
            # A quoted "NaN" or "Infinity" is text, hence mistyped; the loose
            # parse returns such strings bare, while a bare NaN token comes
            # back quoted, so the two can be told apart.
            value = F.when(loose.getField(f.name).isin(*_SPECIAL_FLOAT_TEXT), F.lit(None)) \
                .otherwise(value)
        out.append(F.when(~bad, value).alias(f.name))
    return F.struct(*out, F.when(bad, text).alias("corrupt"))


def _plain(schema: T.StructType) -> T.StructType:
    return T.StructType([f for f in schema.fields if f.name != CORRUPT])


def decode_records(records: DataFrame, schema: T.StructType,
                   keep: tuple[str, ...] = (), time_format: str = MESSAGE_TIME) -> DataFrame:
    """Topic records (Kafka layout) to typed payload columns plus ``corrupt``."""
    decoded = decode_json(F.col("value"), _plain(schema), time_format)
    return records.select(*keep, decoded.alias("_m")).select(*keep, "_m.*")


def encode_json(*cols: Column | str, time_format: str = "yyyy-MM-dd'T'HH:mm:ss.SSSSSS") -> Column:
    """Pack columns into one JSON text; times keep their microseconds."""
    return F.to_json(F.struct(*[_col(c) for c in cols]), {"timestampFormat": time_format,
                                                         "timeZone": "UTC"})


def flatten_struct(df: DataFrame, sep: str = ".") -> DataFrame:
    """Every struct leaf as its own top-level column named by its path.

    Structs are walked at any depth; arrays and maps stay whole.  One select,
    so Catalyst still prunes unused leaves from the scan.
    """
    def leaves(schema: T.StructType, path: list[str]):
        for f in schema.fields:
            here = path + [f.name]
            if isinstance(f.dataType, T.StructType):
                yield from leaves(f.dataType, here)
            else:
                yield here

    cols = []
    for path in leaves(df.schema, []):
        ref = F.col(".".join(f"`{p.replace('`', '``')}`" for p in path))
        cols.append(ref.alias(sep.join(path)))
    return df.select(*cols)
