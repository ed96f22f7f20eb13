"""Quality filtering by weak supervision.

Simple rules look at a text and vote good or bad, or abstain where they can't
tell. How far each rule can be trusted is unknown, so it is estimated from how
the rules agree: expectation-maximisation alternates between the probability
that a document is good, given its votes, and each rule's rates of voting good
on good and on bad documents. A document stays if its probability of being
good is at least one half; one bad vote alone doesn't reject it.

Documents with the same votes are alike to the model. It is fitted on counts
of vote patterns, of which there are at most 3 ** rules.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eventflow.llm.staging import row_hash, text_or_empty, whole_row, without_spaces, words_of, written

SYMBOLS = "#*$%&|<>"
MARKS = "!?"
MIN_WORDS = 50
#: A text is repetitive if more of its words, in percent, lie in repeated windows.
MAX_REPEATED = 50
ITERATIONS = 15
#: Where EM starts: the share of good documents, and how often a rule votes
#: good on good and on bad ones. A bad document fails some rules, not all.
START_SHARE, START_ON_GOOD, START_ON_BAD = 0.8, 0.95, 0.6
#: Votes that the start is worth later on.
PRIOR_VOTES = 20.0
#: A word of letters or digits with ordinary punctuation around it.
PLAIN_WORD = r"^[\p{Ps}\p{Pi}\"']*[\p{L}\p{M}\p{N}'’.,:/@+-]+[\p{Pe}\p{Pf}\"'.,;:!?…]*$"


def rules() -> dict[str, tuple[Column, Column]]:
    """Per rule: when it votes good and when it votes bad."""
    words = F.greatest(F.col("n_words"), F.lit(1))
    symbols, marks, repeated = F.col("n_symbols") / words, F.col("n_marks") / words, F.col("n_repeat_words") / words
    word_length = F.col("word_chars") / words
    capitals = F.col("n_capitals") / F.greatest(F.col("word_chars"), F.lit(1))
    odd = F.col("n_odd_words") / words
    lines = F.col("n_dup_lines") / F.greatest(F.col("n_lines"), F.lit(1))
    return {
        "symbols": (symbols < 0.05, symbols > 0.2),
        "odd_words": (odd < 0.05, odd > 0.2),
        "marks": (marks < 0.05, marks > 0.3),
        "capitals": (capitals < 0.1, capitals > 0.4),
        "word_length": (word_length.between(3, 10), ~word_length.between(2, 15)),
        "repeated_words": (repeated < 0.1, repeated > 0.3),
        "repeated_lines": (lines < 0.1, lines > 0.5),
    }


#: Bits for a window's place, enough for any text; the others hold its hash.
PLACE_BITS = 30


def with_repeats(texts: DataFrame) -> DataFrame:
    """texts with n_repeat_words: words that lie in a window of three words
    found twice or more in the text.

    Windows are compared by 64-bit hashes. Sorting the leading bits of every
    hash, each followed by the window's place, shows the few windows that may
    repeat; only these are then compared by whole hashes.
    """

    def head(x: Column) -> Column:
        return F.shiftrightunsigned(x, PLACE_BITS)

    def starts(candidates: Column) -> Column:
        found = with_value(F.sort_array(candidates), lambda s: F.filter(s, lambda x, i: (x["hash"] == F.get(s, i - 1)["hash"]) | (x["hash"] == F.get(s, i + 1)["hash"])))
        return F.sort_array(F.transform(found, lambda x: x["at"]))

    def covered(at: Column) -> Column:
        """Each window covers three words, or fewer where the next begins."""
        return F.aggregate(F.transform(at, lambda x, i: F.least(F.lit(3), F.coalesce(F.get(at, i + 1) - x, F.lit(3)))), F.lit(0), lambda a, b: a + b)

    hashes = F.transform("words", lambda w, i: F.xxhash64(w, F.get("words", i + 1), F.get("words", i + 2)))
    return (
        texts.withColumn("windows", F.slice(hashes, 1, F.greatest(F.size("words") - 2, F.lit(0))))
        .withColumn("ordered", F.sort_array(F.transform("windows", lambda h, i: F.shiftleft(head(h), PLACE_BITS).bitwiseOR(i.cast("long")))))
        .withColumn("candidates", F.filter("ordered", lambda x, i: (head(x) == head(F.get("ordered", i - 1))) | (head(x) == head(F.get("ordered", i + 1)))))
        .withColumn("candidates", F.transform("candidates", lambda x: x.bitwiseAND(2**PLACE_BITS - 1).cast("int")))
        .withColumn("candidates", F.transform("candidates", lambda at: F.struct(F.get("windows", at).alias("hash"), at.alias("at"))))
        .withColumn("n_repeat_words", F.when(F.size("candidates") == 0, 0).otherwise(with_value(starts(F.col("candidates")), covered)).cast("long"))
    )


def with_value(value: Column, use) -> Column:
    """use(value), with value computed once however often it is used."""
    return F.transform(F.array(value), use)[0]


def measured(docs: DataFrame) -> DataFrame:
    """Counts that the rules look at; a null or empty text has no words."""
    text = F.col("text")
    lines = F.filter(F.split(text, "\n"), lambda line: without_spaces(line) != "")
    telling = F.regexp_replace(text, rf"[^{SYMBOLS}{MARKS}\p{{Lu}}]+", "")
    texts = docs.select("doc_id", text_or_empty().alias("text")).withColumns({"words": words_of(text), "lines": lines, "telling": telling})
    return with_repeats(texts).select(
        "doc_id",
        F.size("words").cast("long").alias("n_words"),
        F.length(F.array_join("words", "")).cast("long").alias("word_chars"),
        removed("telling", SYMBOLS).alias("n_symbols"),
        (F.size("lines") - F.size(F.array_distinct("lines"))).cast("long").alias("n_dup_lines"),
        "n_repeat_words",
        F.size(F.filter("words", lambda word: ~word.rlike(PLAIN_WORD))).cast("long").alias("n_odd_words"),
        F.size("lines").cast("long").alias("n_lines"),
        removed("telling", MARKS).alias("n_marks"),
        F.length(F.translate("telling", SYMBOLS + MARKS, "")).cast("long").alias("n_capitals"),
    )


def removed(column: str, characters: str) -> Column:
    return (F.length(column) - F.length(F.translate(F.col(column), characters, ""))).cast("long")


def voted(counts: DataFrame) -> DataFrame:
    """counts with a vote per rule: 1 good, 0 bad, null for abstaining."""
    return counts.withColumns({f"vote_{name}": F.when(good, 1).when(bad, 0) for name, (good, bad) in rules().items()})


def posterior(votes: list[Column], model: Column) -> Column:
    """Probability that a document with these votes is good. model: `share` of
    good documents, and each rule's rates of voting good `on_good` and `on_bad`."""
    odds = F.log(model["share"] / (1 - model["share"]))
    for k, vote in enumerate(votes):
        good, bad = model["on_good"][k], model["on_bad"][k]
        odds = odds + F.when(vote == 1, F.log(good / bad)).when(vote == 0, F.log((1 - good) / (1 - bad))).otherwise(0.0)
    return 1 / (1 + F.exp(-odds))


def model_of(share: Column, on_good: list[Column], on_bad: list[Column]) -> Column:
    return F.struct(share.alias("share"), F.array(*on_good).alias("on_good"), F.array(*on_bad).alias("on_bad"))


def fitted(patterns: DataFrame, n_rules: int) -> Column:
    """The model that EM finds from patterns(rows, votes)."""

    def improved(model: Column, _: Column) -> Column:
        votes = lambda p: [p["votes"][k] for k in range(n_rules)]
        judged = F.transform("patterns", lambda p: F.struct(p["rows"].alias("rows"), p["votes"].alias("votes"), posterior(votes(p), model).alias("good")))
        return with_value(judged, estimated)

    def estimated(judged: Column) -> Column:
        def mass(good: bool, counted) -> Column:
            part = lambda p: p["rows"] * (p["good"] if good else 1 - p["good"])
            return F.aggregate(judged, F.lit(0.0), lambda total, p: total + F.when(counted(p), part(p)).otherwise(0.0))

        def rate(good: bool, k: int, start: float) -> Column:
            right, all_votes = mass(good, lambda p: p["votes"][k] == 1), mass(good, lambda p: p["votes"][k].isNotNull())
            return (right + PRIOR_VOTES * start) / (all_votes + PRIOR_VOTES)

        good, bad = mass(True, lambda p: F.lit(True)), mass(False, lambda p: F.lit(True))
        share = (good + PRIOR_VOTES * START_SHARE) / (good + bad + PRIOR_VOTES)
        return model_of(share, [rate(True, k, START_ON_GOOD) for k in range(n_rules)], [rate(False, k, START_ON_BAD) for k in range(n_rules)])

    start = model_of(F.lit(START_SHARE), [F.lit(START_ON_GOOD)] * n_rules, [F.lit(START_ON_BAD)] * n_rules)
    together = patterns.agg(F.collect_list(F.struct(F.col("rows").cast("double").alias("rows"), "votes")).alias("patterns"))
    found = together.select(F.aggregate(F.sequence(F.lit(1), F.lit(ITERATIONS)), start, improved).alias("model")).first()["model"]
    return model_of(F.lit(found["share"]), [F.lit(x) for x in found["on_good"]], [F.lit(x) for x in found["on_bad"]])


def judged(docs: DataFrame) -> DataFrame:
    """One row per row of docs: its counts, votes, base_failed (too short or
    repetitive), quality (probability of being good) and kept.

    A null or empty text has no words and so fails the base rules. Equal
    texts get equal verdicts. An empty table gives an empty result. Columns
    other than doc_id and text are ignored.
    """
    rows = written(voted(measured(docs)), "quality-votes")
    votes = [c for c in rows.columns if c.startswith("vote_")]
    patterns = rows.groupBy(F.array(*votes).alias("votes")).agg(F.count("*").alias("rows"))
    failed = (F.col("n_words") < MIN_WORDS) | (100 * F.col("n_repeat_words") > MAX_REPEATED * F.col("n_words"))
    return (
        rows.withColumn("base_failed", failed)
        .withColumn("quality", posterior([F.col(v) for v in votes], fitted(patterns, len(votes))))
        .withColumn("kept", ~F.col("base_failed") & (F.col("quality") >= 0.5))
    )


def good_documents(docs: DataFrame) -> DataFrame:
    """The rows of docs that are kept, whole. Repeated rows stay repeated."""
    rows = docs.select(row_hash().alias("row"), whole_row(docs))
    kept = judged(rows.select(F.col("row").alias("doc_id"), "doc.text")).where("kept").select(F.col("doc_id").alias("row"))
    return rows.join(kept, "row", "left_semi").select("doc.*")
