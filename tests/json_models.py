"""Plain-Python models of the two validators, used as brute-force
references in tests. They read one payload at a time; the library never
does."""

from __future__ import annotations

import datetime as dt
import json
import math
import re

KEYS = ("event_id", "user_id", "event_type", "product_id", "amount", "timestamp")
TYPES = ("click", "view", "purchase", "add_to_cart")
ID_RE = {"event_id": re.compile(r"^evt-[0-9]+$"), "product_id": re.compile(r"^prod-[0-9]+$")}
TS_RE = re.compile(r"^[0-9]{4}-[0-9]{2}-[0-9]{2}[T ][0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,6})?(Z|[+-][0-9]{2}:[0-9]{2})?\Z")


def _no_constants(name):
    raise ValueError(name)


def strict_load(text):
    """The object of a strict JSON text, or None. Repeated keys keep the last value."""
    if text is None:
        return None
    try:
        obj = json.loads(text, parse_constant=_no_constants)
    except (ValueError, RecursionError):
        return None
    return obj if isinstance(obj, dict) else None


def is_number(v):
    return isinstance(v, (int, float)) and not isinstance(v, bool)


def is_integer(v):
    return (isinstance(v, int) and not isinstance(v, bool)) or (isinstance(v, float) and v.is_integer())


def contract_violations(text):
    obj = strict_load(text)
    if obj is None:
        return ["object"]
    out = set()
    if any(k not in obj for k in KEYS):
        out.add("required")
    if any(k not in KEYS for k in obj):
        out.add("additional")
    for k in KEYS:
        if k not in obj:
            continue
        v = obj[k]
        ok = isinstance(v, str) if k in ("event_id", "event_type", "product_id", "timestamp") else (
            is_integer(v) if k == "user_id" else is_number(v)
        )
        if not ok:
            out.add("type")
    for k, rx in ID_RE.items():
        if isinstance(obj.get(k), str) and not rx.search(obj[k]):
            out.add("pattern")
    if "event_type" in obj and obj["event_type"] not in TYPES:
        out.add("enum")
    if is_number(obj.get("user_id")) and obj["user_id"] < 1:
        out.add("minimum")
    if is_number(obj.get("amount")) and obj["amount"] < 0:
        out.add("minimum")
    return sorted(out)


def lenient_load(raw: bytes | None):
    """(text, object-or-None, parsable) of a message value, with Python's
    parser (NaN and Infinity allowed, single quotes not: such payloads
    report parsable=False and are left to hand-written cases)."""
    if raw is None:
        return None, None, True
    text = bytes(raw).decode("utf-8", errors="replace")
    try:
        obj = json.loads(text)
    except (ValueError, RecursionError):
        if "'" not in text:
            return text, None, True
        if '"' in text:
            return text, None, False
        # Single-quoted JSON with no double quotes inside reads the same
        # once the quotes are swapped.
        try:
            obj = json.loads(text.replace("'", '"'))
        except (ValueError, RecursionError):
            return text, None, True
    return text, (obj if isinstance(obj, dict) else None), True


def ingest_reason(raw):
    text, obj, _ = lenient_load(raw)
    if raw is None:
        return "null_value"
    if obj is None:
        return "not_object"
    if "event_id" not in obj or not (isinstance(obj["event_id"], str) or is_number(obj["event_id"])):
        return "event_id"
    u = obj.get("user_id")
    if not (isinstance(u, int) and not isinstance(u, bool) and -(2**31) <= u < 2**31):
        return "user_id"
    if obj.get("event_type") not in TYPES:
        return "event_type"
    a = obj.get("amount")
    if not (is_number(a) and (math.isnan(a) or a >= 0)):
        return "amount"
    return None


def event_time(text):
    if not isinstance(text, str) or not TS_RE.match(text):
        return None
    try:
        t = dt.datetime.fromisoformat(text.replace("Z", "+00:00"))
    except ValueError:
        return None
    if t.tzinfo is not None:
        t = t.astimezone(dt.timezone.utc).replace(tzinfo=None)
    return t
