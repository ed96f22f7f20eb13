"""Comparing query results as multisets of rows."""

from __future__ import annotations

import datetime as dt
import math
from collections import Counter


def norm_value(v):
    if isinstance(v, float):
        if math.isnan(v):
            return "NaN"
        if math.isinf(v):
            return "inf" if v > 0 else "-inf"
        return float(f"{v:.10g}")
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v.isoformat()
    if isinstance(v, (bytes, bytearray, memoryview)):
        return bytes(v).hex().upper()
    if isinstance(v, (list, tuple)):
        return tuple(norm_value(x) for x in v)
    if hasattr(v, "is_integer") and not isinstance(v, float):
        return v
    return v


def norm_rows(rows) -> Counter:
    return Counter(tuple(norm_value(x) for x in r) for r in rows)


def diff(spark_rows, ref_rows, limit: int = 5) -> str:
    a, b = norm_rows(spark_rows), norm_rows(ref_rows)
    if a == b:
        return ""
    only_a = list((a - b).elements())[:limit]
    only_b = list((b - a).elements())[:limit]
    return f"{sum((a - b).values())} rows only in query, {sum((b - a).values())} only in reference\n  query: {only_a}\n  ref:   {only_b}"
