"""Encode typed records as JSON payloads and decode payloads back, strictly.

Encoding uses `to_json`; decoding uses Spark's VARIANT type, which keeps the JSON type
of every field, so a payload is checked field by field against the record schema with
built-in expressions only.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    IntegerType,
    LongType,
    StringType,
    StructType,
    TimestampType,
)

from feedstream.functions.text import decode_text, encode_text

# JSON writer options: keep null fields as `null`, and write times as UTC instants to the
# millisecond, e.g. 2026-11-05T08:15:02.123Z, whatever the session time zone.
JSON_WRITE_OPTIONS = {
    "ignoreNullFields": "false",
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSS'Z'",
    "timeZone": "UTC",
}

# An ISO-8601 date-time that names its zone (Z or an offset), as a time field may hold.
ISO_INSTANT_PATTERN = r"^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}(:\d{2}(\.\d{1,9})?)?(Z|[+-]\d{2}(:?\d{2})?)$"

# Epoch milliseconds of 0001-01-01 and 9999-12-31T23:59:59.999, the timestamp range.
MIN_EPOCH_MILLIS = -62135596800000
MAX_EPOCH_MILLIS = 253402300799999


def to_json_record(record: Column) -> Column:
    """Compact JSON text of a struct: fields in schema order, nulls kept, non-ASCII raw."""
    return F.to_json(record, JSON_WRITE_OPTIONS)


def encode_json(record: Column) -> Column:
    """The UTF-8 JSON payload of a struct column."""
    return encode_text(to_json_record(record))


def _field_is_valid(path_value: Column, json_type: Column, data_type) -> Column:
    """Whether one present, non-null field has the JSON type its column needs."""
    if isinstance(data_type, LongType):
        return json_type == F.lit("BIGINT")
    if isinstance(data_type, IntegerType):
        return (json_type == F.lit("BIGINT")) & F.try_variant_get(path_value, "$", "int").isNotNull()
    if isinstance(data_type, StringType):
        return json_type == F.lit("STRING")
    if isinstance(data_type, TimestampType):
        as_text = F.try_variant_get(path_value, "$", "string")
        as_millis = F.try_variant_get(path_value, "$", "bigint")
        return (
            (json_type == F.lit("STRING"))
            & as_text.rlike(ISO_INSTANT_PATTERN)
            & as_text.try_cast("timestamp").isNotNull()
        ) | (
            (json_type == F.lit("BIGINT"))
            & as_millis.between(F.lit(MIN_EPOCH_MILLIS), F.lit(MAX_EPOCH_MILLIS))
        )
    raise TypeError(f"unsupported record field type {data_type.simpleString()}")


def _field_value(path_value: Column, json_type: Column, data_type) -> Column:
    if isinstance(data_type, TimestampType):
        return F.when(
            json_type == F.lit("STRING"),
            F.try_variant_get(path_value, "$", "string").try_cast("timestamp"),
        ).when(
            json_type == F.lit("BIGINT"),
            F.timestamp_millis(F.try_variant_get(path_value, "$", "bigint")),
        )
    return F.try_variant_get(path_value, "$", data_type.simpleString())


# Columns holding a payload parsed once into a VARIANT, and whether it is one whole
# JSON value; both are shared by every record schema decoded from the same rows.
PARSED_PAYLOAD = "_payload_json"
WHOLE_PAYLOAD = "_payload_whole"


# JSON as the standard has it, with values of any length and depth.
_JSON = {name: str(2**31 - 1) for name in ("maxStringLen", "maxNumLen", "maxNestingDepth")} | {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
}


def _wrapped(text: Column, sentinel: int) -> Column:
    return F.from_json(F.concat(F.lit("["), text, F.lit(f",{sentinel}]")), "variant", _JSON)


def with_parsed_payload(df: DataFrame, payload: str = "value") -> DataFrame:
    """Add the payload parsed as JSON, and whether it is exactly one JSON value.

    Spark's JSON parser stops after the first complete value, so trailing text would
    pass unnoticed. The payload P is therefore parsed as `[P,0]`: when the wrapper's own
    closing bracket ends the array, a two-element array ending in 0 means P is exactly
    one value. P could close the array itself (`{...},0]junk`), so `[P,1]` is parsed too:
    an array closed inside P reads the same in both and cannot end in 0 and in 1.
    """
    if PARSED_PAYLOAD in df.columns:
        return df
    text = decode_text(F.col(payload))
    df = df.withColumn(PARSED_PAYLOAD, _wrapped(text, 0))
    w = F.col(PARSED_PAYLOAD)
    first = (
        F.variant_get(w, "$[2]", "variant").isNull()
        & (F.schema_of_variant(F.variant_get(w, "$[1]", "variant")) == F.lit("BIGINT"))
        & (F.try_variant_get(w, "$[1]", "bigint") == F.lit(0))
    )
    # Only a payload holding "]" can close the wrapper early, so only such a payload
    # needs the second parse.
    second = F.try_variant_get(_wrapped(text, 1), "$[1]", "bigint") == F.lit(1)
    whole = F.when(first & text.contains("]"), second).when(first, F.lit(True))
    return df.withColumn(WHOLE_PAYLOAD, F.coalesce(whole, F.lit(False)))


def parse_records(
    df: DataFrame, schema: StructType, *, payload: str = "value", into: str = "_r"
) -> DataFrame:
    """Add a struct column `into` with `schema`'s fields decoded from a JSON payload, and `valid`.

    A payload is valid when, read as UTF-8 (bad bytes as U+FFFD), it is exactly one JSON
    object, white space around it allowed, whose schema fields are each missing, null or
    of the column's type: integers without fraction or exponent and within the column's
    range; strings; for a time, an ISO-8601 string with a zone or integer epoch
    milliseconds. Field names are case-sensitive and other fields are ignored. Null and
    empty payloads are invalid. The fields of an invalid payload are all null.

    The work is split over successive projections (parse, field lookup, field type,
    value) so each expensive step runs once per row and the generated code stays small.
    """
    original = df.columns
    df = with_parsed_payload(df, payload)
    w = F.col(PARSED_PAYLOAD)
    tmp = f"_{into.strip('_')}_"
    names = [f.name for f in schema.fields]
    df = df.select(
        "*",
        (
            F.col(WHOLE_PAYLOAD)
            & F.startswith(F.schema_of_variant(F.variant_get(w, "$[0]", "variant")), F.lit("OBJECT<"))
        ).alias(tmp + "shape"),
        *[F.variant_get(w, f"$[0]['{n}']", "variant").alias(tmp + "v_" + n) for n in names],
    )
    df = df.select("*", *[F.schema_of_variant(F.col(tmp + "v_" + n)).alias(tmp + "t_" + n) for n in names])
    valid = F.coalesce(F.col(tmp + "shape"), F.lit(False))
    values = []
    for f in schema.fields:
        v, t = F.col(tmp + "v_" + f.name), F.col(tmp + "t_" + f.name)
        present = v.isNotNull() & (t != F.lit("VOID"))
        valid = valid & F.coalesce(~present | _field_is_valid(v, t, f.dataType), F.lit(False))
        values.append(_field_value(v, t, f.dataType).alias(tmp + "x_" + f.name))
    df = df.select("*", valid.alias(tmp + "valid"), *values)
    ok = F.col(tmp + "valid")
    record = F.struct(
        *[F.when(ok, F.col(tmp + "x_" + n)).alias(n) for n in names], ok.alias("valid")
    )
    # The record leaves through a one-row generator. A filter on its fields (say, on
    # `valid`) then stays above it; pushed below the projections above, the filter
    # would inline the parse and re-run it once per field it references.
    return df.select(*original, F.inline(F.array(F.struct(record.alias(into)))))


def decode_records(
    df,
    schema: StructType,
    *,
    payload: str = "value",
    mode: str = "FAILFAST",
    keep: list[str] | None = None,
):
    """Decode the JSON payloads of a message DataFrame into typed columns.

    Returns `keep` columns (default: message_id and key when present), the record's
    fields and `valid`. In FAILFAST mode (the default) the first invalid payload fails the
    job; in PERMISSIVE mode it is kept with null fields and `valid` false.
    """
    mode = mode.upper()
    if mode not in ("FAILFAST", "PERMISSIVE"):
        raise ValueError(f"mode must be FAILFAST or PERMISSIVE, got {mode!r}")
    if keep is None:
        keep = [c for c in ("message_id", "key") if c in df.columns]
    parsed = parse_records(df.select(*keep, payload), schema, payload=payload, into="_record")
    if mode == "FAILFAST":
        located = F.coalesce(F.col("message_id").cast("string"), F.lit("?")) if "message_id" in keep else F.lit("?")
        parsed = parsed.where(
            F.when(F.col("_record.valid"), F.lit(True)).otherwise(
                F.raise_error(F.concat(F.lit("invalid record payload in message "), located))
            )
        )
    return parsed.select(*keep, *[f"_record.{f.name}" for f in schema.fields], "_record.valid")
