"""The event contract, checked as column expressions over whole tables.

The contract is a closed JSON object with six required keys:

    event_id    string matching ^evt-[0-9]+$
    user_id     integer >= 1
    event_type  one of click, view, purchase, add_to_cart
    product_id  string matching ^prod-[0-9]+$
    amount      number >= 0
    timestamp   string (an RFC 3339 date-time, checked only on request)

Bodies must be strict JSON: no NaN, Infinity or single quotes. A repeated
key keeps its last value. Each rule below is one boolean column, so a
table is checked in one pass with no per-row Python.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eventflow.functions.payload import (
    EVENT_KEYS,
    EVENT_TYPES,
    STRICT_OPTIONS,
    is_integral,
    is_number,
    is_string,
    one_object,
    parse_columns,
    variant_kind,
    with_parse,
)

# Rule names, as reported in violations.
RULES = ("object", "required", "additional", "type", "pattern", "enum", "minimum")

# Id patterns; (?d) makes $ accept only a final \n before the end, and
# [0-9] is ASCII digits only.
ID_PATTERNS = {
    "event_id": r"(?d)^evt-[0-9]+$",
    "product_id": r"(?d)^prod-[0-9]+$",
}

STRING_KEYS = ("event_id", "event_type", "product_id", "timestamp")

# Inclusive lower bounds.
MINIMUMS = {"user_id": 1, "amount": 0}

# RFC 3339 date-time: date, T, time, optional fraction, Z or numeric offset;
# T and Z in either case.
RFC3339_PATTERN = (
    r"^[0-9]{4}-[0-9]{2}-[0-9]{2}[Tt][0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]+)?"
    r"([Zz]|[+-]([01][0-9]|2[0-3]):[0-5][0-9])\z"
)


def strict_parse(body: Column) -> Column:
    """Strict parse of a body: every key (repeats kept) mapped to its
    variant value. ``one_object`` of the result is NULL unless the body is
    exactly one strict JSON object; evaluate it once with ``with_parse``."""
    return parse_columns(body, STRICT_OPTIONS, "map<string,variant>")


def object_view(entries: Column) -> Column:
    """The parsed object (a map that keeps repeated keys) as a struct:
    ``keys``, its distinct keys in first-seen order, and one variant field
    per declared key holding that key's last value (SQL NULL when absent,
    a variant null for a JSON null). NULL when the body was not one
    object. Build it once per row (``with_strict_object``): the rules then
    read plain fields instead of searching the map again."""
    fields = [_last_value(entries, key).alias(key) for key in EVENT_KEYS]
    return F.when(entries.isNotNull(), F.struct(F.array_distinct(F.map_keys(entries)).alias("keys"), *fields))


def _last_value(entries: Column, key: str) -> Column:
    matches = F.filter(F.map_entries(entries), lambda e: e["key"] == F.lit(key))
    return F.try_element_at(matches, F.lit(-1))["value"]


def with_strict_object(df: DataFrame, text_col: str, name: str = "_obj") -> DataFrame:
    """Add column ``name``: the ``object_view`` of ``text_col`` parsed
    strictly, or NULL unless it is exactly one strict JSON object. The
    text is parsed once and the view built once per row."""
    parsed = with_parse(df, "_strict", strict_parse(F.col(text_col)))
    mapped = parsed.select(*df.columns, one_object(F.col("_strict")).alias("_entries"))
    viewed = with_parse(mapped, name, object_view(F.col("_entries")))
    return viewed.select(*df.columns, name)


def object_keys(obj: Column) -> Column:
    """Distinct keys of a parsed object, in first-seen order."""
    return obj["keys"]


def member(obj: Column, key: str) -> Column:
    """Value of a declared key in a parsed object (its last value when
    repeated). SQL NULL when absent, a variant null for a JSON null."""
    return obj[key]


def member_json_text(body: Column, key: str) -> Column:
    """JSON text of a member's value as the parser reads it (numbers keep
    their fraction: 42.0 stays 42.0); a repeated key keeps its last value.
    This parses the body again, so call it only under a condition that
    holds for few rows."""
    raw = F.from_json(body, "map<string,string>", STRICT_OPTIONS)
    matches = F.filter(F.map_entries(raw), lambda e: e["key"] == F.lit(key))
    return F.try_element_at(matches, F.lit(-1))["value"]


def has_key(obj: Column, key: str) -> Column:
    return F.array_contains(obj["keys"], F.lit(key))


def is_integer_value(v: Column) -> Column:
    """A JSON number with no fractional part (42 and 42.0 both count)."""
    kind = variant_kind(v)
    as_double = F.try_variant_get(v, "$", "double")
    decimal_whole = kind.startswith("DECIMAL") & v.cast("string").rlike(r"^-?[0-9]+(\.0*)?$")
    # The remainder, unlike floor(), also holds beyond 64 bits; it is NaN for infinity and NaN.
    double_whole = kind.isin("DOUBLE", "FLOAT") & (as_double % F.lit(1.0) == 0)
    return is_integral(v) | decimal_whole | double_whole


def integer_value(v: Column) -> Column:
    """An integer-valued JSON number as decimal(38,0), else NULL."""
    return F.when(is_integer_value(v), F.try_variant_get(v, "$", "decimal(38,0)"))


def type_ok(key: str, v: Column) -> Column:
    if key in STRING_KEYS:
        return is_string(v)
    if key == "user_id":
        return is_integer_value(v)
    return is_number(v)


def string_value(v: Column) -> Column:
    return F.when(is_string(v), F.variant_get(v, "$", "string"))


def number_value(v: Column) -> Column:
    return F.when(is_number(v), F.try_variant_get(v, "$", "double"))


def rule_columns(obj: Column) -> dict[str, Column]:
    """One boolean column per rule (True = broken) for a parsed object.

    ``obj`` is the object view made by ``with_strict_object``; when it is
    NULL only the object rule is reported.
    """
    values = {k: member(obj, k) for k in EVENT_KEYS}
    keys = object_keys(obj)
    required = F.size(F.array_except(F.array(*[F.lit(k) for k in EVENT_KEYS]), keys)) > 0
    additional = F.size(F.array_except(keys, F.array(*[F.lit(k) for k in EVENT_KEYS]))) > 0
    mistyped = [values[k].isNotNull() & ~type_ok(k, values[k]) for k in EVENT_KEYS]
    pattern = [
        F.coalesce(~string_value(values[k]).rlike(p), F.lit(False)) for k, p in ID_PATTERNS.items()
    ]
    et = values["event_type"]
    enum = et.isNotNull() & ~F.coalesce(string_value(et).isin(*EVENT_TYPES), F.lit(False))
    minimum = [
        F.coalesce(number_value(values[k]) < F.lit(bound), F.lit(False)) for k, bound in MINIMUMS.items()
    ]
    parsed = obj.isNotNull()
    return {
        "object": ~parsed,
        "required": parsed & required,
        "additional": parsed & additional,
        "type": parsed & _any(mistyped),
        "pattern": parsed & _any(pattern),
        "enum": parsed & enum,
        "minimum": parsed & _any(minimum),
    }


def _any(cols: list[Column]) -> Column:
    out = cols[0]
    for c in cols[1:]:
        out = out | c
    return F.coalesce(out, F.lit(False))


def violations(obj: Column) -> Column:
    """Sorted names of the broken rules; empty when the body passes."""
    rules = rule_columns(obj)
    return F.array_sort(F.array_compact(F.array(*[F.when(c, F.lit(name)) for name, c in rules.items()])))


def first_violation(obj: Column) -> Column:
    """The first broken rule in declaration order, NULL when none."""
    rules = rule_columns(obj)
    out = F.lit(None).cast("string")
    for name in reversed(RULES):
        out = F.when(rules[name], F.lit(name)).otherwise(out)
    return out


def passes(obj: Column) -> Column:
    """True when the body passes every rule (never NULL)."""
    return F.size(violations(obj)) == 0


def rfc3339_ok(text: Column) -> Column:
    """True when text is an RFC 3339 date-time naming a real instant."""
    # Spark reads offsets up to 18 hours only, so date and time are read without it.
    local = F.regexp_replace(F.upper(text), r"(Z|[+-][0-9:]{5})\z", "")
    return F.coalesce(text.rlike(RFC3339_PATTERN) & local.try_cast("timestamp_ntz").isNotNull(), F.lit(False))
