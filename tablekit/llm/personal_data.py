"""Personal data in texts: weak labelers vote on candidate spans, in DataFrame functions only.

Every candidate span gets votes from three kinds of labelers: its own form
(patterns), lists of known values (gazetteers) and the words before it
(context).  Expectation maximisation estimates from the votes alone how
reliable each labeler is, and its soft labels train a span classifier.
"""

from __future__ import annotations

import math
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tablekit.llm.tables import read_table

#: Candidate patterns by kind, in the order in which spans that start together are listed.  A run that can't match from
#: its start can't from its middle either, so matches only start where a run or the last match ends; that keeps long runs cheap.
PATTERNS = {
    "email": r"(?:(?<![A-Za-z0-9._%+-])|\G)[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?:(?<![0-9])|\G)[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
    "card": r"[0-9](?:[\x20-]?[0-9])++",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
    "secret": r"(?:(?<![A-Za-z0-9_])|\G)(?=[A-Za-z_]*+[0-9])(?=[0-9_]*+[A-Za-z])[A-Za-z0-9_]{16,}+",
    "number": r"(?:(?<![0-9A-Za-z+.-])|\G)[0-9]{2,4}-[0-9]{2,4}-[0-9]{3,6}(?![0-9A-Za-z.-])",
}
#: Kinds whose valid candidates always count; the classifier decides on the others.
CERTAIN = ["email", "ip", "card", "phone"]
#: Values that are common in documentation rather than in anyone's data, and so vote against a span.
PLACEHOLDERS = r"(?i)^(?:0{2,3}-0{2}-0{4}|123-45-6789|127\.0\.0\.1|0\.0\.0\.0|.*(?:abcdef|012345|xxxx|sample|dummy).*)$"
#: Words that announce personal data of each kind.
CONTEXT = {
    "email": r"(?i)mail|contact|write", "ip": r"(?i)\bip\b|address|host|login", "card": r"(?i)card|visa|payment|account",
    "phone": r"(?i)phone|tel\b|call|mobile|fax", "secret": r"(?i)token|secret|passw|key|auth|credential", "number": r"(?i)ssn|social|passport|\bid\b|tax",
}
CONTEXT_CHARACTERS = 24
BLOCK_CHARACTERS = 2048
SPANS = "array<struct<start:int,end:int,kind:string,form:int,listed:int,told:int,size:int,digits:int,spaced:int>>"
FEATURES = ["kind", "size", "digits", "spaced", "context"]


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body`` of a value that is computed once, however often the body uses it."""
    return F.transform(F.array(value), body)[0]


def running(values: Column, combine: Callable[[Column, Column], Column]) -> Column:
    """Each value combined with all before it, by doubling: arrays are copied once per power of two, not per value."""
    def double(reached: Column, back: Column) -> Column:
        return F.transform(reached, lambda x, i: F.when(i >= back, combine(x, F.get(reached, i - back))).otherwise(x))

    powers = F.transform(F.sequence(F.lit(0), F.ceil(F.log2(F.size(values) + F.lit(1))).cast("int")), lambda p: F.pow(F.lit(2), p).cast("int"))
    return F.aggregate(powers, values, double)


def blocks(text: Column) -> Column:
    """The text in blocks of equal size, so that a place far behind is reached without counting from the start."""
    return F.regexp_extract_all(text, F.lit(f"(?s).{{1,{BLOCK_CHARACTERS}}}"), F.lit(0))


def between(text_blocks: Column, start: Column, end: Column) -> Column:
    """What stands from ``start`` to before ``end``."""
    first = F.floor(start / BLOCK_CHARACTERS).cast("int")
    near = F.slice(text_blocks, first + 1, F.floor(end / BLOCK_CHARACTERS).cast("int") - first + 1)
    return F.substring(F.array_join(near, ""), start - first * BLOCK_CHARACTERS + 1, end - start)


def matches(text: Column, pattern: str) -> Column:
    """All matches from left to right as (start, end, value); places count code points.

    What lies between the matches tells where they start.
    """
    zipped = F.arrays_zip(F.split(text, pattern, -1).alias("gap"), F.regexp_extract_all(text, F.lit(pattern), F.lit(0)).alias("hit"))
    none = F.array().cast("array<struct<start:int,end:int,value:string>>")

    def place(parts: Column) -> Column:
        ends = running(F.transform(parts, lambda x: F.length(x["gap"]) + F.length(x["hit"])), lambda a, b: a + b)
        return F.transform(F.arrays_zip(parts["hit"].alias("hit"), ends.alias("end")), lambda x: F.struct(
            (x["end"] - F.length(x["hit"])).alias("start"), x["end"].alias("end"), x["hit"].alias("value")))

    return F.when(text.rlike(pattern), let(F.filter(zipped, lambda x: x["hit"].isNotNull()), place)).otherwise(none)


def luhn(digits: Column) -> Column:
    """Whether a string of digits passes the Luhn checksum."""
    def weighed(i: Column) -> Column:
        digit = F.substring(F.reverse(digits), i, F.lit(1)).cast("int")
        return F.when(i % 2 == 1, digit).otherwise(digit * 2 - F.when(digit > 4, 9).otherwise(0))

    return F.aggregate(F.transform(F.sequence(F.lit(1), F.length(digits)), weighed), F.lit(0), lambda a, x: a + x) % 10 == 0


def valid(kind: str, value: Column) -> Column:
    """Whether a match has the form that its kind asks for."""
    digits = F.regexp_replace(value, "[^0-9]", "")
    if kind == "ip":
        return ~value.rlike(r"(?:^|\.)0*(?:25[6-9]|2[6-9][0-9]|[3-9][0-9]{2}|[1-9][0-9]{3,})(?:\.|$)")
    if kind == "card":
        return F.when(F.length(digits).between(14, 19), luhn(digits)).otherwise(False)
    if kind == "phone":
        return F.length(digits).between(10, 15)
    return F.lit(True)


def candidates(text: Column) -> Column:
    """Candidate spans of all kinds with their votes (1 for, -1 against, 0 none) and features."""
    def described(kind: str, text_blocks: Column) -> Column:
        def describe(x: Column) -> Column:
            value, size = x["value"], x["end"] - x["start"]
            ahead = between(text_blocks, F.greatest(F.lit(0), x["start"] - CONTEXT_CHARACTERS), x["start"])
            told = ahead.rlike(CONTEXT[kind])
            share = F.length(F.regexp_replace(value, "[^0-9]", "")) / size
            form = {"secret": value.rlike("^(?:[0-9a-f]{16,}|(?=.*[a-z])(?=.*[A-Z]).*)$"), "number": value.rlike("^[0-9]{3}-[0-9]{2}-[0-9]{4}$")}
            return F.struct(
                x["start"].alias("start"), x["end"].alias("end"), F.lit(kind).alias("kind"),
                F.when(form.get(kind, F.lit(True)), 1).otherwise(-1).alias("form"),
                F.when(value.rlike(PLACEHOLDERS), -1).otherwise(0).alias("listed"),
                F.when(told, 1).otherwise(0).alias("told"),
                F.floor(F.log2(size + F.lit(1))).cast("int").alias("size"), F.floor(share * 4).cast("int").alias("digits"),
                F.when(ahead.rlike(r"(?:^|\s)$"), 1).otherwise(0).alias("spaced"))

        return F.transform(F.filter(matches(text, PATTERNS[kind]), lambda x: valid(kind, x["value"])), describe)

    found = let(blocks(text), lambda text_blocks: F.concat(*[described(kind, text_blocks) for kind in PATTERNS]))
    return F.when(text.rlike("[0-9@]"), found).otherwise(F.array().cast(SPANS))


@dataclass
class SpanClassifier:
    """Log-odds of a span being personal data: a base value and what each feature value adds."""

    base: float
    weights: dict[str, float]

    def score(self, span: Column) -> Column:
        if not self.weights:
            return F.lit(0.5)
        table = F.create_map(*[F.lit(x) for item in self.weights.items() for x in item])
        odds = sum((F.coalesce(table[feature_key(f, span)], F.lit(0.0)) for f in FEATURES), F.lit(self.base))
        return 1 / (1 + F.exp(-odds))


def feature_key(name: str, span: Column) -> Column:
    field = {"context": "told"}.get(name, name)
    return F.concat_ws(":", F.lit(name), span["kind"], span[field].cast("string"))


def reliabilities(patterns: list[tuple[tuple[int, ...], float]], rounds: int = 30) -> dict[tuple[int, ...], float]:
    """Chance that a span with given votes is personal data, by expectation maximisation over vote patterns.

    Starts from the majority vote; each labeler's chance of each vote, given
    the truth, and the share of true spans are re-estimated in every round.
    """
    belief = {votes: 1 / (1 + math.exp(-sum(votes) or -0.1)) for votes, _ in patterns}
    for _ in range(rounds):
        share = [1.0, 1.0]
        seen: dict[tuple[int, int, int], float] = {}
        for votes, n in patterns:
            for truth, weight in ((1, n * belief[votes]), (0, n * (1 - belief[votes]))):
                share[truth] += weight
                for labeler, vote in enumerate(votes):
                    seen[truth, labeler, vote] = seen.get((truth, labeler, vote), 0) + weight
        for votes, _ in patterns:
            odds = math.log(share[1] / share[0])
            for labeler, vote in enumerate(votes):
                agree = [(seen.get((t, labeler, vote), 0) + (2 if vote == (1 if t else -1) else 1)) / (share[t] + 4) for t in (0, 1)]
                odds += math.log(agree[1] / agree[0])
            belief[votes] = 1 / (1 + math.exp(-max(-30.0, min(30.0, odds))))
    return belief


def train(docs: DataFrame, text: str = "text") -> SpanClassifier:
    """Learn the span classifier from all texts; no labels are needed.

    Only counts per combination of votes and features, a few hundred rows
    however many texts there are, reach the estimation.
    """
    spans = docs.select(F.explode_outer(candidates(F.col(text))).alias("s")).where("s is not null")
    keys = [feature_key(f, F.col("s")).alias(f) for f in FEATURES]
    rows = spans.groupBy("s.form", "s.listed", "s.told", *keys).count().collect()
    votes: dict[tuple[int, ...], float] = {}
    for r in rows:
        votes[r["form"], r["listed"], r["told"]] = votes.get((r["form"], r["listed"], r["told"]), 0) + r["count"]
    belief = reliabilities(list(votes.items()))
    return fit([([r[f] for f in FEATURES], belief[r["form"], r["listed"], r["told"]], r["count"]) for r in rows])


def fit(rows: list[tuple[list[str], float, int]], steps: int = 400, rate: float = 1.0) -> SpanClassifier:
    """Logistic regression on counted feature combinations with soft labels.

    Counts enter by their logarithm, so that a kind that is found everywhere
    doesn't drown the others.
    """
    mass = [math.log2(1 + n) for *_, n in rows]
    weights = {key: 0.0 for keys, *_ in rows for key in keys}
    base, total = 0.0, sum(mass) or 1.0
    for _ in range(steps):
        slope, base_slope = dict.fromkeys(weights, 0.0), 0.0
        for (keys, truth, _), n in zip(rows, mass):
            odds = base + sum(weights[k] for k in keys)
            miss = n / total * (truth - 1 / (1 + math.exp(-odds)))
            base_slope += miss
            for key in keys:
                slope[key] += miss
        base += rate * base_slope
        weights = {k: w + rate * (slope[k] - 0.001 * w) for k, w in weights.items()}
    return SpanClassifier(base, weights)


def personal_spans(text: Column, model: SpanClassifier) -> Column:
    """Spans of personal data by start, then kind: array of (start, end, kind, score).

    Valid e-mail and IP addresses, card and phone numbers always count; other
    candidates count from a score of one half.  NULL and empty texts have none.
    """
    order = F.create_map(*[F.lit(x) for i, kind in enumerate(PATTERNS) for x in (kind, i)])
    scored = F.transform(candidates(F.coalesce(text, F.lit(""))), lambda s: F.struct(
        s["start"].alias("start"), order[s["kind"]].alias("rank"), s["end"].alias("end"), s["kind"].alias("kind"), model.score(s).alias("score")))
    return F.array_sort(F.filter(scored, lambda s: s["kind"].isin(CERTAIN) | (s["score"] >= 0.5)))


def redacted(text: Column, spans: Column) -> Column:
    """The text with every span replaced by its kind in angle brackets; overlapping spans share one mark."""
    def mark(s: Column, done: Column, text_blocks: Column) -> Column:
        kept = between(text_blocks, done, s["start"])
        return F.when(s["start"] >= done, F.concat(kept, F.lit("<"), F.upper(s["kind"]), F.lit(">"))).otherwise("")

    def join(text_blocks: Column, ends: Column) -> Column:
        marked = F.transform(spans, lambda s, i: mark(s, F.coalesce(F.get(ends, i - 1), F.lit(0)), text_blocks))
        return F.concat(F.array_join(marked, ""), between(text_blocks, F.element_at(ends, -1), F.length(text)))

    def cut(text_blocks: Column) -> Column:
        return let(running(spans["end"], F.greatest), lambda ends: join(text_blocks, ends))

    return F.when(F.size(spans) > 0, let(blocks(text), cut)).otherwise(text)


def listing(spans: Column) -> Column:
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def document_personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """Personal data in every document: counts by certain kind, all spans, and a digest of the certain ones."""
    docs = read_table(spark, folder, "documents")
    found = docs.select("doc_id", personal_spans(F.col("text"), train(docs)).alias("all"))
    found = found.withColumn("sure", F.filter("all", lambda s: s["kind"].isin(CERTAIN)))
    counts = [F.size(F.filter("sure.kind", F.lit(kind).eqNullSafe)).cast("long").alias(f"n_{kind}") for kind in CERTAIN]
    return found.select("doc_id", *counts, F.sha2(listing(F.col("sure")), 256).alias("base_sha256"), listing(F.col("all")).alias("spans"))
