"""Reading topic payloads the way the ingest does.

The ingest is lenient about JSON syntax (single quotes, NaN and Infinity
are accepted, text after the object is ignored) but strict about the fields
it keeps. Every expression here is a built-in Spark expression, so parsing
stays inside the JVM; each payload is parsed once.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# The six keys of the event payload, in declaration order.
EVENT_KEYS = ("event_id", "user_id", "event_type", "product_id", "amount", "timestamp")

# Event types the ingest keeps (exact, case-sensitive strings).
EVENT_TYPES = ("click", "view", "purchase", "add_to_cart")

# Rejection reasons, in the order they are checked.
REJECT_REASONS = ("null_value", "not_object", "event_id", "user_id", "event_type", "amount")

# Event time text: date, T or a space, time, optional fraction of up to six digits,
# optional Z or +HH:MM / -HH:MM. No offset means UTC.
EVENT_TIME_PATTERN = (
    r"^[0-9]{4}-[0-9]{2}-[0-9]{2}[T ][0-9]{2}:[0-9]{2}:[0-9]{2}"
    r"(\.[0-9]{1,6})?(Z|[+-][0-9]{2}:[0-9]{2})?\z"
)

LENIENT_OPTIONS: dict[str, str] = {"allowSingleQuotes": "true", "allowNonNumericNumbers": "true"}
STRICT_OPTIONS: dict[str, str] = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}

# Where the parser puts a text that isn't a JSON object.
MALFORMED = "_malformed"
FIELDS_STRUCT = "struct<" + ", ".join(f"{k}: variant" for k in EVENT_KEYS) + f", {MALFORMED}: string>"

INTEGRAL_TYPES = ("TINYINT", "SMALLINT", "INT", "BIGINT")
INT32_MIN, INT32_MAX = -(2**31), 2**31 - 1


def payload_text(value: Column) -> Column:
    """Message value bytes as UTF-8 text; invalid bytes become U+FFFD."""
    return F.make_valid_utf8(value.cast("string"))


def _wrap_array(text: Column) -> Column:
    return F.concat(F.lit("["), text, F.lit("\n]"))


def single_value_check(text: Column, options: dict[str, str]) -> Column:
    """True unless text carries junk after its first JSON value.

    The payload is parsed inside ``[ ... ]`` so that trailing commas or
    extra values fail. Spark's JSON reader ignores anything after the root
    value, so a payload such as ``{...}] junk`` would close the wrapper
    early; only payloads holding a ``]`` can do that, and only those are
    parsed a second time, inside an object wrapper that a stray ``]``
    breaks.
    """
    as_member = F.from_json(F.concat(F.lit('{"x":'), text, F.lit("\n}")), "x string", options)
    return F.when(F.instr(text, "]") == 0, F.lit(True)).otherwise(as_member["x"].isNotNull())


def parse_columns(text: Column, options: dict[str, str], element_type: str) -> Column:
    """A struct of the two parses of a payload: ``parsed``, the payload
    read inside ``[ ... ]`` as an array of ``element_type``, and ``single``,
    the syntax check of ``single_value_check``. Produce it once per row
    (see ``with_parse``) and derive the object with ``one_object``."""
    parsed = F.from_json(_wrap_array(text), f"array<{element_type}>", options)
    return F.struct(parsed.alias("parsed"), single_value_check(text, options).alias("single"))


def with_parse(df: DataFrame, name: str, parse: Column) -> DataFrame:
    """Add ``parse`` as column ``name``, evaluated exactly once per row.

    The column comes out of a generator (``inline``), which later
    projections and filters cannot inline, so the JSON is never parsed
    twice even when many expressions read the result.
    """
    return df.select("*", F.inline(F.array(F.struct(parse.alias(name)))))


def one_object(parse: Column) -> Column:
    """The parsed object when the payload is exactly one JSON object, else NULL."""
    parsed = parse["parsed"]
    first = F.try_element_at(parsed, F.lit(1))
    ok = (F.size(parsed) == 1) & first.isNotNull() & parse["single"]
    return F.when(F.coalesce(ok, F.lit(False)), first)


def lenient_parse(text: Column) -> Column:
    """Lenient parse of one JSON object into six variant fields.

    Single quotes, NaN and Infinity are accepted; keys are case-sensitive,
    a repeated key keeps its last value; other keys and any text after the
    object are ignored. ``lenient_object`` of the result is NULL unless the
    text starts with a JSON object. Missing keys give SQL NULL, a JSON null
    a variant null.
    """
    return F.from_json(text, FIELDS_STRUCT, LENIENT_OPTIONS | {"columnNameOfCorruptRecord": MALFORMED})


def lenient_object(parse: Column) -> Column:
    """The object that ``lenient_parse`` read, NULL when there was none."""
    return F.when(parse[MALFORMED].isNull(), parse)


def variant_kind(v: Column) -> Column:
    """JSON kind of a variant: STRING, BIGINT, DECIMAL(p,s), DOUBLE, BOOLEAN, VOID, ..."""
    return F.schema_of_variant(v)


def is_string(v: Column, kind: Column | None = None) -> Column:
    return (variant_kind(v) if kind is None else kind) == "STRING"


def is_integral(v: Column, kind: Column | None = None) -> Column:
    """A JSON number written without a fraction or exponent."""
    return (variant_kind(v) if kind is None else kind).isin(*INTEGRAL_TYPES)


def is_number(v: Column, kind: Column | None = None) -> Column:
    k = variant_kind(v) if kind is None else kind
    return k.isin(*INTEGRAL_TYPES, "DOUBLE", "FLOAT") | k.startswith("DECIMAL")


def to_json_text(v: Column) -> Column:
    """JSON text of a variant value (null, numbers, true, ...)."""
    return F.to_json(v)


def string_or_number_text(v: Column, kind: Column | None = None) -> Column:
    """A string value, or a number's text; anything else gives NULL.

    A number written with a fraction keeps one: the parsed value of 42.0
    is an integral decimal, which would read "42", so it reads "42.0".
    """
    k = variant_kind(v) if kind is None else kind
    text = v.cast("string")
    # Without a fraction, only a number beyond 64 bits is a decimal.
    whole_decimal = k.startswith("DECIMAL") & k.endswith(",0)") & F.try_variant_get(v, "$", "bigint").isNotNull()
    number_text = F.when(whole_decimal, F.concat(text, F.lit(".0"))).otherwise(text)
    return F.when(is_string(v, k), F.variant_get(v, "$", "string")).when(is_number(v, k), number_text)


def as_int32(v: Column, kind: Column | None = None) -> Column:
    """An integral JSON number within signed 32 bits, else NULL."""
    as_long = F.try_variant_get(v, "$", "bigint")
    return F.when(
        is_integral(v, kind) & as_long.between(INT32_MIN, INT32_MAX), as_long.cast("int")
    )


def as_double(v: Column, kind: Column | None = None) -> Column:
    """Any JSON number (NaN and Infinity included) as a double, else NULL."""
    return F.when(is_number(v, kind), F.try_variant_get(v, "$", "double"))


def parse_event_time(text: Column) -> Column:
    """Event time text to a UTC instant, NULL when missing or unreadable.

    Requires a UTC session time zone for texts without an offset.
    """
    return F.when(text.rlike(EVENT_TIME_PATTERN), text.try_cast("timestamp"))


def field_kinds(fields: Column) -> list[Column]:
    """The JSON kind of each of the six fields, as ``_kind_<key>`` columns.

    Select these once, in their own projection, and pass the result to
    ``event_fields``: every typed field then reuses its kind instead of
    describing the same variant again.
    """
    return [variant_kind(fields[k]).alias(f"_kind_{k}") for k in EVENT_KEYS]


def event_fields(fields: Column, kinds: dict[str, Column] | None = None) -> dict[str, Column]:
    """Typed event columns from the object given by ``lenient_object(lenient_parse(...))``.

    ``kinds`` maps each key to its precomputed kind column (see
    ``field_kinds``); without it kinds are computed inline.
    """
    k = kinds or {}
    ts_variant = fields["timestamp"]
    timestamp_text = string_or_number_text(ts_variant, k.get("timestamp"))
    return {
        "event_id": string_or_number_text(fields["event_id"], k.get("event_id")),
        "user_id": as_int32(fields["user_id"], k.get("user_id")),
        "event_type": string_or_number_text(fields["event_type"], k.get("event_type")),
        "product_id": string_or_number_text(fields["product_id"], k.get("product_id")),
        "amount": as_double(fields["amount"], k.get("amount")),
        "timestamp": timestamp_text,
        "event_ts": F.when(is_string(ts_variant, k.get("timestamp")), parse_event_time(timestamp_text)),
    }


def reject_reason(value_is_null: Column, fields: Column, event: dict[str, Column]) -> Column:
    """First reason the ingest drops a record, NULL when it is kept."""
    amount = event["amount"]
    return (
        F.when(value_is_null, F.lit("null_value"))
        .when(fields.isNull(), F.lit("not_object"))
        .when(event["event_id"].isNull(), F.lit("event_id"))
        .when(event["user_id"].isNull(), F.lit("user_id"))
        .when(~F.coalesce(event["event_type"].isin(*EVENT_TYPES), F.lit(False)), F.lit("event_type"))
        .when(~F.coalesce((amount >= 0) | F.isnan(amount), F.lit(False)), F.lit("amount"))
    )
