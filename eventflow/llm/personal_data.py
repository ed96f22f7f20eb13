"""Personal data in texts: strict formats, and a model for looser ones.

Spans that match a strict format and its checks are always personal data.
Looser generators propose more: phone numbers without a country code, card
numbers split by other signs, disguised addresses. Boosted trees judge these
by format and context. As right they are taught strict spans rewritten into
the looser forms, in the place where they were found; as wrong, candidates that
are known to be something else: version numbers, dates, failed check digits.
The threshold for each kind is calibrated on all spans held back from training.

The trained trees become a SQL expression, so texts are read once and no row
leaves the JVM. Places count code points; ends are exclusive.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import partial, reduce

from pyspark.ml.classification import GBTClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eventflow.llm.staging import text_or_empty, written

#: Strict formats. Possessive quantifiers and the look-behinds, which only skip
#: places where no leftmost match can start, keep matching linear.
STRICT = {
    "email": r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
    "card": r"[0-9](?:[\x20-]?[0-9])++",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
#: Generators of further candidates, and of the look-alikes that teach the trees.
LOOSE = {
    "email": r"(?<![A-Za-z0-9._%+-])[A-Za-z0-9._%+-]++ ?(?:\(at\)|\[at\]|@) ?[A-Za-z0-9-]++(?: ?(?:\(dot\)|\[dot\]|\.) ?[A-Za-z0-9-]++)++",
    "ip": r"(?<![0-9.])[0-9]{1,3}+(?:(?:\[\.\]|\(\.\)|\.)[0-9]{1,3}+){1,5}+",
    "card": r"(?<![0-9])[0-9]{4}+(?:[ ./_-]{1,2}+[0-9]{4}+){3}+(?![0-9])",
    "phone": r"(?<![0-9+(])\(?[0-9]{2,4}+\)?[ ./-]{1,2}+[0-9]{3,4}+[ ./-][0-9]{3,4}+(?![0-9])",
}
CONTEXT = 24
#: Words before a span that speak for a kind of personal data.
HINTS = r"(?i)(tel|phone|fon|call|fax|mobil|card|karte|carte|tarjeta|visa|mail|contact|kontakt|host|addr)"
#: Spans that the trees learn from, at most. Half of all spans are held back
#: for the thresholds, however many these are.
SAMPLE = 20_000
#: Share of right spans that a threshold must reach on those held back.
PRECISION = 0.98
LEAST_TRAINING = 50
#: Texts without a match hold no personal data of these kinds.
POSSIBLE = r"[0-9@]|[(\[]at[)\]]"


#: Matches handled together when their places are added up.
TOGETHER = 256
SPAN = "struct<value:string,before:string,after:string,start:int,end:int>"
#: Stands in for each character of a strict span while looser ones are sought.
MASK = "\x01"


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """body applied to a value that is worked out once, however often it occurs."""
    return F.transform(F.array(value), body)[0]


def cut(text: Column, pattern: str) -> Column:
    """text as pieces: a gap and the match after it (null after the last gap).
    Matches are the leftmost ones that don't overlap."""
    piece = lambda gap, value: F.struct(gap.alias("gap"), value.alias("value"))
    return let(text, lambda t: F.zip_with(F.split(t, pattern, -1), F.regexp_extract_all(t, F.lit(pattern), F.lit(0)), piece))


def joined(pieces: Column, wanted: Callable[[Column], Column], mark: Callable[[Column], Column]) -> Column:
    """The text of pieces again, with a mark in place of the wanted matches."""
    part = lambda p: F.concat(p["gap"], F.when(p["value"].isNull(), "").when(wanted(p), mark(p["value"])).otherwise(p["value"]))
    return F.array_join(F.transform(pieces, part), "")


def in_context(pieces: Column) -> Column:
    """Each piece with the text before and after its match, as far as the
    matches next to it."""
    nothing = F.array(F.lit(None).cast("struct<gap:string,value:string>"))
    piece = lambda p, n: F.struct(
        p["gap"].alias("gap"), p["value"].alias("value"), F.right(p["gap"], F.lit(CONTEXT)).alias("before"), F.left(n["gap"], F.lit(2)).alias("after")
    )
    return let(pieces, lambda all: F.zip_with(all, F.slice(F.concat(all, nothing), F.lit(2), F.size(all)), piece))


def found(text: Column, pattern: str) -> Column:
    """Matches with their context and places. Lengths are added up in blocks,
    so the time for a text grows in step with its matches."""
    length = lambda p: F.length(p["gap"]) + F.coalesce(F.length(p["value"]), F.lit(0))
    total = lambda block: F.aggregate(block, F.lit(0), lambda n, p: n + length(p))
    sums = lambda sizes: F.aggregate(sizes, F.array(F.lit(0)), lambda all, n: F.concat(all, F.array(F.element_at(all, -1) + n)))

    def add(state: Column, piece: Column) -> Column:
        begin = state["at"] + F.length(piece["gap"])
        end = begin + F.length(piece["value"])
        span = F.struct(piece["value"].alias("value"), piece["before"].alias("before"), piece["after"].alias("after"), begin.alias("start"), end.alias("end"))
        return F.when(piece["value"].isNull(), state).otherwise(F.struct(end.alias("at"), F.concat(state["spans"], F.array(span)).alias("spans")))

    def placed(block: Column, at: Column) -> Column:
        start = F.struct(at.alias("at"), F.array().cast(f"array<{SPAN}>").alias("spans"))
        return F.when(block.isNotNull(), F.aggregate(block, start, add, lambda state: state["spans"])).otherwise(F.array().cast(f"array<{SPAN}>"))

    def in_blocks(pieces: Column) -> Column:
        starts = F.sequence(F.lit(1), F.size(pieces), F.lit(TOGETHER))
        return F.transform(starts, lambda i: F.slice(pieces, i, F.lit(TOGETHER)))

    blocks = let(in_context(cut(text, pattern)), in_blocks)
    return let(blocks, lambda b: F.flatten(F.zip_with(b, sums(F.transform(b, total)), placed)))


def digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]+", "")


def luhn(number: Column) -> Column:
    """Whether a string of digits has a valid check digit."""

    def value(digit: Column, place: Column) -> Column:
        twice = digit.cast("int") * (1 + F.pmod(place, F.lit(2)))
        return F.when(twice > 9, twice - 9).otherwise(twice)

    parts = F.transform(F.array_remove(F.split(F.reverse(number), ""), ""), value)
    return F.pmod(F.aggregate(parts, F.lit(0), lambda a, b: a + b), F.lit(10)) == 0


def valid(kind: str, value: Column) -> Column:
    n = F.length(digits(value))
    if kind == "ip":
        return F.forall(F.split(value, r"\."), lambda p: F.lpad(F.regexp_replace(p, "^0+", ""), 3, "0").between("000", "255") & (F.length(F.regexp_replace(p, "^0+", "")) <= 3))
    if kind == "card":
        return n.between(13, 19) & F.when(n.between(13, 19), luhn(digits(value))).otherwise(False)
    return n.between(9, 15) if kind == "phone" else F.lit(True)


def right(kind: str, span: Column) -> Column:
    return valid(kind, span["value"])


def strict_spans(text: Column, kind: str) -> Column:
    telling = {"email": "@", "phone": "+"}.get(kind)
    possible = F.contains(text, F.lit(telling)) if telling else text.rlike("[0-9]")
    spans = F.filter(found(text, STRICT[kind]), partial(right, kind))
    return F.when(possible, spans).otherwise(F.array().cast(f"array<{SPAN}>"))


def measures(kind: Column, span: Column) -> dict[str, Column]:
    """Format and context of a candidate; none tells whether its checks pass."""
    value, before = span["value"], span["before"]
    n = F.length(digits(value))
    return {
        "is_email": kind == "email", "is_ip": kind == "ip", "is_card": kind == "card", "is_phone": kind == "phone",
        "length": F.length(value), "digits": n, "digit_share": n / F.length(value),
        "groups": F.size(F.split(value, "[^0-9]+")), "spaces": F.length(value) - F.length(F.replace(value, F.lit(" "), F.lit(""))),
        "dots": F.length(value) - F.length(F.replace(value, F.lit("."), F.lit(""))),
        "longest_group": F.array_max(F.transform(F.split(value, "[^0-9]+"), lambda g: F.length(g))),
        "hint": before.rlike(HINTS), "letter_before": before.rlike(r"[\p{L}_=\"]$"), "letter_after": span["after"].rlike(r"^[\p{L}_\"]"),
    }


def something_else(kind: str, span: Column) -> Column:
    """Whether a candidate is known not to be personal data of its kind."""
    value = span["value"]
    if kind == "email":
        return ~value.rlike("[A-Za-z]{2}$")
    if kind == "card":
        return ~luhn(digits(value))
    if kind == "ip":  # a version, or a section of a text
        parts = F.split(value, r"[\[\]().]+")
        return (F.size(parts) != 4) | F.exists(parts, lambda p: p.cast("int") > 255)
    longer = span["before"].rlike("[0-9][ ./,-]?$") | span["after"].rlike("^[ ./,-]?[0-9]")
    return longer | value.rlike(r"(?<![0-9])(?:19|20)[0-9]{2}(?![0-9])")


def loosely(kind: str, value: Column) -> Column:
    """A strict span's value in one of the looser forms of its kind; null where
    it has none."""
    choose = lambda *forms: F.element_at(F.array(*forms), (F.pmod(F.xxhash64(value), F.lit(len(forms))) + 1).cast("int"))
    number = digits(value)
    part = lambda start, n: F.substring(number, start, n)
    if kind == "email":
        name, host = F.substring_index(value, "@", 1), F.substring_index(value, "@", -1)
        spelled = F.replace(host, F.lit("."), F.lit(" (dot) "))
        form = choose(F.concat(name, F.lit(" (at) "), spelled), F.concat(name, F.lit("[at]"), host), F.concat(name, F.lit(" @ "), host), F.concat(name, F.lit(" [at] "), F.replace(host, F.lit("."), F.lit("[dot]"))))
    elif kind == "ip":
        form = choose(*(F.replace(value, F.lit("."), F.lit(dot)) for dot in ("[.]", "(.)")))
    elif kind == "card":
        form = choose(*(F.concat_ws(sign, part(1, 4), part(5, 4), part(9, 4), part(13, 8)) for sign in (".", "/", "_", " - ")))
    else:  # the same number as dialled at home
        area, middle, end = part(-10, 3), part(-7, 3), part(-4, 4)
        form = choose(F.concat(F.lit("("), area, F.lit(") "), middle, F.lit("-"), end), F.concat_ws("-", area, middle, end), F.concat_ws(" ", area, middle, end), F.concat_ws(".", area, middle, end))
    return F.when(form.rlike(f"^(?:{LOOSE[kind]})$"), form)


def masked(text: Column) -> Column:
    """text with strict spans blotted out, at its old length."""
    for kind, pattern in STRICT.items():
        text = joined(cut(text, pattern), partial(right, kind), lambda value: F.repeat(F.lit(MASK), F.length(value)))
    return text


def tagged(kind: str, spans: Column, *more: Column) -> Column:
    return F.transform(spans, lambda s: F.struct(F.lit(kind).alias("kind"), s.alias("span"), *more))


def named(kind: str, spans: Column) -> Column:
    """Spans as kind:start:end."""
    return F.transform(spans, lambda s: F.concat_ws(":", F.lit(kind), s["start"], s["end"]))


def trees_of(model) -> list[tuple[float, object]]:
    return list(zip(model.treeWeights, (tree._call_java("rootNode") for tree in model.trees)))


def walked(node, values: list[Column]) -> Column:
    """A decision tree as nested conditions."""
    if node.subtreeDepth() == 0:
        return F.lit(float(node.prediction()))
    split = node.split()
    return F.when(values[split.featureIndex()] <= split.threshold(), walked(node.leftChild(), values)).otherwise(walked(node.rightChild(), values))


def chance(trees: list[tuple[float, object]], values: list[Column]) -> Column:
    margin = reduce(lambda a, b: a + b, (walked(root, values) * weight for weight, root in trees))
    return 1 / (1 + F.exp(-2 * margin))


def with_strict(docs: DataFrame) -> DataFrame:
    text = docs.select("doc_id", text_or_empty().alias("text"))
    return text.withColumns({kind: strict_spans(F.col("text"), kind) for kind in STRICT})


def candidates(text: Column) -> dict[str, Column]:
    """Looser matches of a masked text, by kind."""
    return {kind: found(text, pattern) for kind, pattern in LOOSE.items()}


def learned(rows: DataFrame) -> tuple[list, dict[str, float]]:
    """Boosted trees and a threshold per kind, from rewritten strict spans and
    candidates that are something else."""
    text = F.col("text")
    rewritten = lambda k: F.transform(k, lambda s: F.struct(loosely(k, s["value"]).alias("value"), *(s[c].alias(c) for c in ("before", "after", "start", "end"))))
    taught = F.concat(*(tagged(k, F.filter(rewritten(k), lambda s: s["value"].isNotNull()), F.lit(1.0).alias("label")) for k in STRICT))
    wrong = F.concat(*(tagged(k, F.filter(c, partial(something_else, k)), F.lit(0.0).alias("label")) for k, c in candidates(F.col("masked")).items()))
    seen = rows.where(text.rlike(POSSIBLE)).withColumn("masked", masked(text))
    spans = seen.select(F.xxhash64("text").alias("text_hash"), F.inline(F.concat(taught, wrong)))
    measured = {name: value.cast("double").alias(name) for name, value in measures(F.col("kind"), F.col("span")).items()}
    order = F.xxhash64("text_hash", "span.start", "kind")
    spans = written(spans.select("kind", "label", order.alias("order"), *measured.values()), "spans")
    held_back = F.pmod("order", F.lit(2)) == 0
    sample = written(spans.where(~held_back).orderBy("order").limit(SAMPLE), "span-sample")
    counts = {r["label"]: r["count"] for r in sample.groupBy("label").count().collect()}
    if min(counts.get(0.0, 0), counts.get(1.0, 0)) < LEAST_TRAINING:
        return [], {}
    names = list(measured)
    training = VectorAssembler(inputCols=names, outputCol="features").transform(sample)
    trees = trees_of(GBTClassifier(maxIter=10, maxDepth=3, seed=1).fit(training))
    judged = spans.where(held_back).select("kind", "label", F.round(chance(trees, [F.col(n) for n in names]), 2).alias("chance"))
    at_least = judged.groupBy("kind", "chance").agg(F.sum("label").alias("right"), F.count("*").alias("all")).collect()
    limits = {}
    for kind in STRICT:
        right = total = 0.0
        for row in sorted((r for r in at_least if r["kind"] == kind), key=lambda r: -r["chance"]):
            right, total = right + row["right"], total + row["all"]
            if right >= PRECISION * total and row["chance"] >= 0.5:
                limits[kind] = row["chance"]
    return trees, limits


def accepted(trees: list, limits: dict[str, float], kind: str, span: Column) -> Column:
    """Whether the trees take a candidate for personal data."""
    if kind not in limits:
        return F.lit(False)
    values = [F.coalesce(v.cast("double"), F.lit(0.0)) for v in measures(F.lit(kind), span).values()]
    likely = let(F.array(*values), lambda v: F.round(chance(trees, [v[i] for i in range(len(values))]), 2) >= limits[kind])
    return ~something_else(kind, span) & likely


def personal_spans(docs: DataFrame) -> DataFrame:
    """One row per row of docs: doc_id, text and, for each kind of personal
    data, its strict spans; `added` has the spans that the trees accept.

    A null or empty text has no spans. Repeated rows get equal spans. With too
    few spans to learn from, none are added. Other columns are ignored.
    """
    rows = with_strict(docs)
    trees, limits = learned(rows)
    nothing = F.array().cast(f"array<struct<kind:string,span:{SPAN}>>")
    if not limits:
        return rows.withColumn("added", nothing)
    more = candidates(F.col("masked"))
    judge = partial(accepted, trees, limits)
    added = F.concat(*(tagged(k, F.filter(more[k], partial(judge, k))) for k in LOOSE))
    possible = F.col("text").rlike(POSSIBLE)
    return rows.withColumn("masked", F.when(possible, masked(F.col("text")))).withColumn("added", F.when(possible, added).otherwise(nothing)).drop("masked")


def redacted(docs: DataFrame) -> DataFrame:
    """docs' doc_id and text with personal data, strict and added, replaced by
    its kind in brackets. Where spans overlap, the kind listed first is named."""
    text = docs.select("doc_id", text_or_empty().alias("text"))
    trees, limits = learned(with_strict(docs))
    for kind, pattern in STRICT.items():
        text = text.withColumn("text", joined(cut(F.col("text"), pattern), partial(right, kind), named_mark(kind)))
    for kind, pattern in LOOSE.items():
        wanted = partial(accepted, trees, limits, kind)
        text = text.withColumn("text", joined(in_context(cut(F.col("text"), pattern)), wanted, named_mark(kind)))
    return text


def named_mark(kind: str) -> Callable[[Column], Column]:
    return lambda value: F.lit(f"[{kind}]")


def listed(docs: DataFrame) -> DataFrame:
    """One row per row of docs: doc_id, n_email, n_ip, n_card and n_phone of
    the strict formats, base_sha256 (of their spans) and spans (all of them).
    Spans are listed as kind:start:end, by kind and start, joined by commas.
    """
    rows = personal_spans(docs)
    base = F.concat(*(named(k, F.col(k)) for k in STRICT))

    def together(kind: str) -> Column:
        more = F.transform(F.filter("added", lambda c: c["kind"] == kind), lambda c: c["span"])
        places = F.transform(F.concat(F.col(kind), more), lambda s: F.struct(s["start"].alias("start"), s["end"].alias("end")))
        return named(kind, F.array_sort(places))

    return rows.select(
        "doc_id",
        *(F.size(k).cast("long").alias(f"n_{k}") for k in STRICT),
        F.sha2(F.array_join(base, ","), 256).alias("base_sha256"),
        F.array_join(F.concat(*map(together, STRICT)), ",").alias("spans"),
        F.size("added").cast("long").alias("n_added"),
    )
