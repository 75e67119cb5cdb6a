"""Reading ride payloads: bytes to text, text to JSON, JSON to ride records.

Three readings of one payload, all as column expressions that stay in the
JVM:

* **well-formed**: the text, after optional leading white space, starts
  with one complete RFC 8259 value; trailing text is ignored, and NaN,
  single quotes, comments and bare control characters are errors.  This
  is ``try_parse_json`` (which also gives the semi-structured value);
  repeated keys keep their last value when the session sets
  ``spark.sql.variant.allowDuplicateKeys``.
* **strict**: a well-formed object whose seven ride fields are present,
  not JSON null, and of the right JSON type (no coercion: ``"40.7"`` is
  not a number, ``12.5`` is not an int, ``12.0`` is).
* **permissive**: ``from_json`` against the fixed nullable schema; what
  does not fit becomes null and the row stays.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ridewire.schemas import PERMISSIVE_RIDE, WIRE_RIDE

INT_MIN = -(2**31)
INT_MAX = 2**31 - 1

# Options of the permissive reader: timestamps without an offset are UTC.
PERMISSIVE_OPTIONS = {"timeZone": "UTC", "mode": "PERMISSIVE"}


def _c(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def utf8_text(raw: Column | str) -> Column:
    """Bytes to text; each maximal invalid UTF-8 subsequence becomes U+FFFD."""
    return F.make_valid_utf8(_c(raw).cast("string"))


def is_blank(text: Column | str) -> Column:
    """Empty or only JSON white space (space, tab, line feed, carriage return)."""
    return F.regexp_like(_c(text), F.lit(r"^[ \t\n\r]*$"))


# a number or literal at the start of a text, whatever follows it
BARE_VALUE = r"\A[ \t\n\r]*(-?(?:0|[1-9][0-9]*)(?:\.[0-9]+)?(?:[eE][+-]?[0-9]+)?|true|false|null)"


def parse_variant(text: Column | str) -> Column:
    """The payload's first JSON value as a variant; null when not well-formed.

    The parser wants white space behind a bare number or literal, so such a
    value is cut out first.
    """
    bare = F.regexp_like(_c(text), F.lit(r"\A[ \t\n\r]*[-0-9tfn]"))
    return F.try_parse_json(F.when(bare, F.regexp_extract(_c(text), BARE_VALUE, 1)).otherwise(_c(text)))


def is_wellformed(text: Column | str) -> Column:
    return parse_variant(text).isNotNull()


def with_parsed(df, text: str, out: str = "v"):
    """Add column ``out``, the variant parsed from column ``text``, computed once.

    A filter on a parsed value would otherwise be pushed below the
    projection that computes it, copying the parse into every condition
    that mentions it (and below any repartition).  Producing the value from
    a one-row generator keeps it a single, materialised computation.
    """
    parsed = F.struct(parse_variant(F.col(text)).alias(out))
    return df.select("*", F.inline(F.array(parsed)))


def _json_type(v: Column, field: str) -> Column:
    """JSON type name of ``field`` in object ``v`` (null when missing)."""
    return F.schema_of_variant(F.try_variant_get(v, f"$.{field}", "variant"))


def _is_string(v: Column, field: str) -> Column:
    return _json_type(v, field) == F.lit("STRING")


def _is_number(v: Column, field: str) -> Column:
    t = _json_type(v, field)
    return t.isin("BIGINT", "DOUBLE") | t.startswith("DECIMAL")


def _is_int32(v: Column, field: str) -> Column:
    """A JSON number whose value is whole and within 32-bit signed range."""
    exact = F.try_variant_get(v, f"$.{field}", "decimal(38,18)")
    return (
        _is_number(v, field)
        & exact.isNotNull()
        & (exact == F.floor(exact))
        & exact.between(INT_MIN, INT_MAX)
    )


STRING_FIELDS = ("ride_id", "timestamp", "ride_status")
NUMBER_FIELDS = ("latitude", "longitude", "meter_increment")
INT_FIELDS = ("point_idx",)


def is_ride_object(v: Column) -> Column:
    """True when variant ``v`` is an object holding a complete, correctly
    typed ride record (extra fields allowed).  A field path only resolves
    inside an object, so requiring the fields also rejects arrays and
    scalars without inspecting the whole value."""
    cond = F.lit(True)
    for f in STRING_FIELDS:
        cond = cond & _is_string(v, f)
    for f in NUMBER_FIELDS:
        cond = cond & _is_number(v, f)
    for f in INT_FIELDS:
        cond = cond & _is_int32(v, f)
    return F.coalesce(cond, F.lit(False))


def strict_fields(v: Column) -> list[Column]:
    """Typed camelCase columns of a valid ride object; numbers rounded to float."""
    return [
        F.variant_get(v, "$.ride_id", "string").alias("rideId"),
        F.variant_get(v, "$.point_idx", "int").alias("pointIdx"),
        F.variant_get(v, "$.latitude", "float").alias("latitude"),
        F.variant_get(v, "$.longitude", "float").alias("longitude"),
        F.variant_get(v, "$.meter_increment", "float").alias("meterIncrement"),
        F.variant_get(v, "$.timestamp", "string").alias("timestamp"),
        F.variant_get(v, "$.ride_status", "string").alias("rideStatus"),
    ]


def reject_reason(raw: Column | str, text: Column | str, v: Column) -> Column:
    """First failed strict check: null, empty, malformed, structure; null if valid."""
    return (
        F.when(_c(raw).isNull(), F.lit("null"))
        .when(is_blank(text), F.lit("empty"))
        .when(v.isNull(), F.lit("malformed"))
        .when(~is_ride_object(v), F.lit("structure"))
    )


def permissive_ride(text: Column | str, schema: T.StructType = PERMISSIVE_RIDE) -> Column:
    """Struct of the payload read against ``schema``; unreadable parts are null."""
    return F.from_json(_c(text), schema, PERMISSIVE_OPTIONS)


def _reads_as_text(text: Column | str, field: str, start: str) -> Column:
    """True when the last value of ``field`` is quoted text that begins with pattern ``start``."""
    key = rf"""["']{field}["']\s*:\s*"""
    return F.regexp_like(_c(text), F.lit(rf"""(?s){key}["']{start}(?!.*{key})"""))


def _as_written(text: Column | str, field: str, value: Column) -> Column:
    """``value`` read from a number, spelled as in the payload: the reader turns 1.50 into 1.5."""
    literal = F.regexp_extract(_c(text), rf"""(?s).*["']{field}["']\s*:\s*(-?[0-9][0-9.eE+-]*)""", 1)
    same = literal.try_cast("double") == F.btrim(value, F.lit('"')).try_cast("double")
    return F.when(F.regexp_like(value, F.lit(r"""\A(?:-?[0-9][0-9.E+-]*|"-?Infinity")\z""")) & same, literal).otherwise(value)


def permissive_fields(text: Column | str, schema: T.StructType = PERMISSIVE_RIDE) -> list[Column]:
    """Columns of the permissive reading, from one generator so that filters do not repeat the parse.

    The JSON reader takes a time without a date as today's, and ``"NaN"`` or
    ``"Infinity"`` in quotes as numbers; both are null here.
    """
    def fields(parsed: Column) -> Column:
        found = []
        for f in schema.fields:
            value = parsed.getField(f.name)
            if isinstance(f.dataType, T.TimestampType):
                value = F.when(value.isNotNull() & ~_reads_as_text(text, f.name, r"\s*T?\d{1,2}:"), value)
            elif isinstance(f.dataType, (T.FloatType, T.DoubleType)):
                special = F.isnan(value) | (F.abs(value) == float("inf"))
                value = F.when(~special | ~_reads_as_text(text, f.name, r"[+-]?(?:NaN|Inf|INF)"), value)
            elif isinstance(f.dataType, T.StringType):
                value = _as_written(text, f.name, value)
            found.append(value.alias(f.name))
        return F.struct(*found)

    return [F.inline(F.transform(F.array(permissive_ride(text, schema)), fields))]


def wire_fields(text: Column | str) -> list[Column]:
    """All nine wire fields read permissively."""
    return permissive_fields(text, WIRE_RIDE)
