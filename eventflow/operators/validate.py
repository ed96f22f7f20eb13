"""Contract checks over the publisher outbox (or any column of JSON text).

Rules are evaluated row by row with column expressions (no shuffle);
results that are reported per draft are then reduced by draft_id, which
shuffles only ids and small arrays, never the bodies. Repeated outbox rows
are identical copies, so any copy speaks for its draft.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eventflow.functions import contract as C
from eventflow.functions.payload import EVENT_KEYS, to_json_text, variant_kind


def with_contract(df: DataFrame, text_col: str = "body") -> DataFrame:
    """Add ``_obj``: the strictly parsed object of ``text_col`` (NULL unless
    it is exactly one strict JSON object). The text is parsed once."""
    return C.with_strict_object(df, text_col, "_obj")


def with_violations(df: DataFrame, text_col: str = "body") -> DataFrame:
    """Add ``violations``: the sorted names of broken rules, empty when the
    text passes."""
    checked = with_contract(df, text_col)
    return checked.select(*df.columns, C.violations(F.col("_obj")).alias("violations"))


def draft_violations(drafts: DataFrame) -> DataFrame:
    """One row per draft_id: the rules its body breaks."""
    per_row = with_violations(drafts.select("draft_id", "body"))
    return per_row.groupBy("draft_id").agg(F.any_value("violations").alias("violations"))


def valid_rows(df: DataFrame, text_col: str = "body") -> DataFrame:
    """Rows whose text passes the contract, all columns unchanged, repeats kept."""
    checked = with_contract(df, text_col)
    return checked.where(C.passes(F.col("_obj"))).select(*df.columns)


def violation_counts(df: DataFrame, group_col: str, id_col: str | None, text_col: str) -> DataFrame:
    """Per group and rule, how many rows (or distinct ids) break it."""
    cols = [group_col] + ([id_col] if id_col else [])
    per_row = with_violations(df.select(*cols, text_col), text_col)
    exploded = per_row.select(*cols, F.explode("violations").alias("rule"))
    if id_col:
        return exploded.groupBy(group_col, "rule").agg(F.count_distinct(id_col).alias("n"))
    return exploded.groupBy(group_col, "rule").agg(F.count(F.lit(1)).alias("n"))


def _objects(drafts: DataFrame) -> DataFrame:
    """draft_id and the parsed object, for drafts that are one strict JSON object."""
    return with_contract(drafts.select("draft_id", "body")).where(F.col("_obj").isNotNull())


def missing_keys(drafts: DataFrame) -> DataFrame:
    objs = _objects(drafts)
    required = F.array(*[F.lit(k) for k in EVENT_KEYS])
    missing = F.array_sort(F.array_except(required, C.object_keys(F.col("_obj"))))
    out = objs.select("draft_id", missing.alias("missing_keys")).where(F.size("missing_keys") > 0)
    return out.groupBy("draft_id").agg(F.any_value("missing_keys").alias("missing_keys"))


def mistyped_keys(drafts: DataFrame) -> DataFrame:
    objs = _objects(drafts)
    obj = F.col("_obj")
    flags = [
        F.when(C.member(obj, k).isNotNull() & ~C.type_ok(k, C.member(obj, k)), F.lit(k)) for k in EVENT_KEYS
    ]
    bad = F.array_sort(F.array_compact(F.array(*flags)))
    out = objs.select("draft_id", bad.alias("bad_keys")).where(F.size("bad_keys") > 0)
    return out.groupBy("draft_id").agg(F.any_value("bad_keys").alias("bad_keys"))


def pattern_failures(drafts: DataFrame) -> DataFrame:
    objs = _objects(drafts)
    obj = F.col("_obj")
    checks = []
    for key, pattern in C.ID_PATTERNS.items():
        value = C.string_value(C.member(obj, key))
        checks.append(F.struct(F.lit(key).alias("field"), value.alias("value"), value.rlike(pattern).alias("ok")))
    rows = objs.select("draft_id", F.inline(F.array(*checks)))
    failing = rows.where(F.col("value").isNotNull() & ~F.col("ok"))
    return failing.groupBy("draft_id", "field").agg(F.any_value("value").alias("value"))


def enum_failures(drafts: DataFrame) -> DataFrame:
    objs = with_contract(drafts.select("draft_id", "body")).where(F.col("_obj").isNotNull())
    et = C.member(F.col("_obj"), "event_type")
    kind = variant_kind(et)
    rows = objs.where(et.isNotNull()).select(
        "draft_id",
        "body",
        C.string_value(et).alias("_s"),
        to_json_text(et).alias("_json"),
        kind.alias("_kind"),
        (kind == "STRING").alias("is_string"),
    )
    bad = rows.where(~F.coalesce(F.col("_s").isin(*C.EVENT_TYPES), F.lit(False)))
    # Fractional numbers are shown as written; only those rows parse again.
    number_text = F.when(
        F.col("_kind").startswith("DECIMAL") | F.col("_kind").isin("DOUBLE", "FLOAT"),
        C.member_json_text(F.col("body"), "event_type"),
    )
    value = F.when(F.col("is_string"), F.col("_s")).otherwise(F.coalesce(number_text, F.col("_json")))
    return bad.groupBy(value.alias("bad_value"), "is_string").agg(F.count_distinct("draft_id").alias("drafts"))


def minimum_failures(drafts: DataFrame) -> DataFrame:
    objs = _objects(drafts)
    obj = F.col("_obj")
    checks = F.array(
        *[F.struct(F.lit(k).alias("field"), C.number_value(C.member(obj, k)).alias("value"), F.lit(float(b)).alias("bound"))
          for k, b in C.MINIMUMS.items()]
    )
    rows = objs.select("draft_id", F.inline(checks)).where(F.col("value") < F.col("bound"))
    return rows.groupBy("draft_id", "field").agg(F.any_value("value").alias("value"))


def extra_keys(drafts: DataFrame) -> DataFrame:
    objs = _objects(drafts)
    extra = F.array_except(C.object_keys(F.col("_obj")), F.array(*[F.lit(k) for k in EVENT_KEYS]))
    rows = objs.select("draft_id", F.explode(extra).alias("key_name"))
    return rows.groupBy("key_name").agg(F.count_distinct("draft_id").alias("drafts"))


def bad_datetimes(drafts: DataFrame) -> DataFrame:
    objs = _objects(drafts)
    ts = C.string_value(C.member(F.col("_obj"), "timestamp"))
    rows = objs.select("draft_id", ts.alias("timestamp_text")).where(
        F.col("timestamp_text").isNotNull() & ~C.rfc3339_ok(F.col("timestamp_text"))
    )
    return rows.groupBy("draft_id").agg(F.any_value("timestamp_text").alias("timestamp_text"))


def gate(drafts: DataFrame, max_user_id: int | None = None) -> DataFrame:
    """Fail fast on the first draft (by created_at, then draft_id) that
    breaks the contract; otherwise one row with the number of rows checked.

    With ``max_user_id``, a passing draft whose user_id is larger also
    fails (rule ``key_size``: its id does not fit the message key). The
    whole outbox is checked in one aggregation here, so a caller that writes
    afterwards writes nothing on failure.
    """
    checked = with_contract(drafts.select("draft_id", "created_at", "body"))
    rule = C.first_violation(F.col("_obj"))
    if max_user_id is not None:
        # As a double, since ids may exceed every integer type.
        too_large = C.number_value(C.member(F.col("_obj"), "user_id")) > F.lit(float(max_user_id))
        rule = F.coalesce(rule, F.when(too_large, F.lit("key_size")))
    all_rules = F.array_union(C.violations(F.col("_obj")), F.array_compact(F.array(F.when(rule == "key_size", rule))))
    per_row = checked.select("draft_id", "created_at", rule.alias("rule"), all_rules.alias("all_rules"))
    failing = F.struct("created_at", "draft_id", "rule", "all_rules")
    summary = per_row.agg(
        F.count(F.lit(1)).alias("n"),
        F.min(F.when(F.col("rule").isNotNull(), failing)).alias("first_failure"),
    )
    found = summary.first()
    if failure := found["first_failure"]:
        rules = ", ".join(failure["all_rules"])
        raise ValueError(f"Schema violation: draft {failure['draft_id']} breaks {failure['rule']} (all broken rules: {rules})")
    return drafts.sparkSession.range(1).select(F.lit(found["n"]).cast("bigint").alias("checked"))
