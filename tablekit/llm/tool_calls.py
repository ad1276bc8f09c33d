"""Chat records with tool calls: link results to calls, order them, check arguments, write canonical JSON."""

from __future__ import annotations

import functools
import json
import math
import re

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablekit.llm.tables import stored

#: An argument of this form stands for the result of another call: {"$result": "<call id>"}.
REFERENCE = "$result"
TYPES = {"object": dict, "array": list, "string": str, "boolean": bool, "null": type(None)}
#: Schema keywords that are checked, and those that only describe a value; any other is reported, not passed over.
CHECKED = {"type", "enum", "minimum", "maximum", "pattern", "anyOf", "items", "properties", "required", "additionalProperties"}
DESCRIPTIVE = {"title", "description", "default", "examples", "format", "$schema", "$id", "$comment"}


def canonical(value: object) -> str:
    """JSON with sorted keys, no spaces and no escapes but the necessary ones."""
    return json.dumps(value, sort_keys=True, separators=(",", ":"), ensure_ascii=False, allow_nan=False)


def is_reference(value: object) -> bool:
    return isinstance(value, dict) and value.keys() == {REFERENCE} and isinstance(value[REFERENCE], str)


def has_type(value: object, kind: str) -> bool:
    if kind in ("number", "integer"):
        return isinstance(value, (int, float)) and not isinstance(value, bool) and math.isfinite(value) and (kind == "number" or value == int(value))
    return kind in TYPES and isinstance(value, TYPES[kind])


def fault(value: object, schema: dict, place: str = "arguments") -> str | None:
    """First way in which a value breaks a JSON schema, or None; see ``CHECKED`` for the keywords."""
    if is_reference(value):
        return None  # known only once the other call has run
    if unknown := sorted(schema.keys() - CHECKED - DESCRIPTIVE):
        return f"{place}: the schema's {unknown[0]} can't be checked"
    kinds = schema.get("type", [])
    kinds = [kinds] if isinstance(kinds, str) else kinds
    if kinds and not any(has_type(value, kind) for kind in kinds):
        return f"{place}: not {' or '.join(kinds)}"
    if "anyOf" in schema and all(fault(value, choice, place) for choice in schema["anyOf"]):
        return f"{place}: fits none of the choices"
    if isinstance(value, str) and not re.search(schema.get("pattern", ""), value):
        return f"{place}: breaks the pattern"
    if "enum" in schema and value not in schema["enum"]:
        return f"{place}: not among the allowed values"
    if isinstance(value, (int, float)) and not schema.get("minimum", value) <= value <= schema.get("maximum", value):
        return f"{place}: out of bounds"
    if isinstance(value, list):
        parts = [(x, schema.get("items", {}), f"{place}[{i}]") for i, x in enumerate(value)]
    elif isinstance(value, dict):
        known = schema.get("properties", {})
        if missing := sorted(set(schema.get("required", ())) - value.keys()):
            return f"{place}.{missing[0]}: missing"
        if schema.get("additionalProperties") is False and (extra := sorted(value.keys() - known.keys())):
            return f"{place}.{extra[0]}: unknown"
        others = schema.get("additionalProperties", {})
        parts = [(x, known.get(k, others if isinstance(others, dict) else {}), f"{place}.{k}") for k, x in sorted(value.items())]
    else:
        parts = []
    return next((f for part in parts if (f := fault(*part))), None)


def references(value: object) -> list[str]:
    if is_reference(value):
        return [value[REFERENCE]]
    inner = value.values() if isinstance(value, dict) else value if isinstance(value, list) else ()
    return sorted({r for x in inner for r in references(x)})


def checked_arguments(schemas: dict[str, dict]):
    """Function column: canonical arguments, their first fault, and the calls they refer to."""

    @F.pandas_udf("arguments string, fault string, needs array<string>")
    def check(names: pd.Series, texts: pd.Series) -> pd.DataFrame:
        rows = []
        for name, text in zip(names, texts):
            try:
                value = json.loads(text if text else "{}")
                wrong = fault(value, schemas[name]) if name in schemas else "unknown tool"
                rows.append((canonical(value), wrong, references(value)))
            except (ValueError, RecursionError):
                rows.append((None, "arguments: not JSON", []))
        return pd.DataFrame(rows, columns=["arguments", "fault", "needs"])

    return check


def levels(calls: DataFrame) -> DataFrame:
    """Depth of every call below the calls whose results it uses: 0 where there are none.

    Calls are settled level by level, all conversations at once, until none is
    left whose needs are met.  A call in a circle, or one that needs a call of a
    later turn or none at all, gets no level.
    """
    keys = ["conv_id", "call_id"]
    needs = stored(calls.select(*keys, "turn", F.explode("needs").alias("need")), "needs")
    settled = calls.where(F.size("needs") == 0).select(*keys, "turn", F.lit(0).alias("level"))
    if needs.isEmpty():
        return settled.drop("turn")
    settled = stored(settled, "levels")
    newest, level = settled, 0
    while not newest.isEmpty():
        level += 1
        known = settled.select("conv_id", F.col("call_id").alias("need"), F.col("turn").alias("since"))
        ready = (needs.join(known, ["conv_id", "need"], "left").groupBy(*keys, "turn")
                 .agg(F.min(F.coalesce(F.col("since") <= F.col("turn"), F.lit(False))).alias("ready")).where("ready")
                 .join(settled, keys, "left_anti"))
        newest = stored(ready.select(*keys, "turn", F.lit(level).alias("level")), "levels")
        settled = settled.union(newest)
    return settled.drop("turn")


def told_apart(rows: DataFrame, order: list[str]) -> DataFrame:
    """Add ``apart``: ``orphan`` for rows without ids, ``repeated`` for all but the first row of an id, else NULL."""
    keys = ["conv_id", "call_id"]
    rows = stored(rows.withColumn("row", F.monotonically_increasing_id()), "numbered")
    first = rows.dropna(subset=keys).groupBy(*keys).agg(F.min(F.struct(*order, "row")).alias("first"))
    rows = rows.join(first.select("first.row", F.lit(True).alias("leads")), "row", "left")
    apart = F.when(F.col("conv_id").isNull() | F.col("call_id").isNull(), "orphan").when(F.col("leads").isNull(), "repeated")
    return rows.withColumn("apart", apart).drop("row", "leads")


def linked_records(messages: DataFrame, calls: DataFrame, results: DataFrame, schemas: dict[str, dict]) -> DataFrame:
    """Canonical JSON records of conversations, each tool result right after its call.

    ``messages``: conv_id, turn, role, text.  ``calls``: conv_id, turn, place,
    call_id, name, arguments (JSON).  ``results``: conv_id, call_id, content.
    Calls and results meet by conversation and call id.  Returns conv_id, turn,
    level, place, kind (message, call, result), call_id, status and record;
    sorting by the columns up to kind gives a topological order: a call comes
    after the calls whose results it uses.

    status: ``ok``; for calls ``unanswered``, ``unordered`` (needs can't be met)
    or the first fault of the arguments; for results ``orphan`` without a call.
    A call or result without ids is an orphan of its own; of several with the
    same id the first counts, by turn and place, or by content, and the others
    are ``repeated``.  NULL texts become null in JSON.  Other columns are not read.
    """
    keys = ["conv_id", "call_id"]
    calls = told_apart(calls.select(*keys, "turn", "place", "name", "arguments"), ["turn", "place", "name", "arguments"])
    calls = stored(calls.withColumn("a", checked_arguments(schemas)("name", "arguments")).drop("arguments").select("*", "a.*").drop("a"), "calls")
    results = told_apart(results.select(*keys, "content"), ["content"])
    checked = calls.where("apart is null").drop("apart")
    ordered = checked.join(levels(checked), keys, "left")
    answers = results.where("apart is null").select(*keys, "content", F.lit(True).alias("answered"))
    both = ordered.withColumn("called", F.lit(True)).hint("shuffle_hash").join(answers, keys, "full")

    @F.pandas_udf("string")
    def record(role: pd.Series, text: pd.Series, call_id: pd.Series, name: pd.Series, arguments: pd.Series) -> pd.Series:
        def one(role, text, call_id, name, arguments):
            if role == "call":
                call = {"id": call_id, "name": name, "arguments": None if arguments is None else json.loads(arguments)}
                return canonical({"role": "assistant", "tool_calls": [call]})
            return canonical({"role": role, "content": text} | ({"tool_call_id": call_id} if role == "tool" else {}))

        return pd.Series([one(*x) for x in zip(role, text, call_id, name, arguments)], dtype=object)

    none = F.lit(None).cast("string")
    status = (F.when(F.col("fault").isNotNull(), F.col("fault")).when(F.col("level").isNull(), "unordered")
              .when(F.col("answered").isNull(), "unanswered").otherwise("ok"))
    rows = [
        messages.select("conv_id", "turn", F.lit(-1).alias("level"), F.lit(0).alias("place"), F.lit("message").alias("kind"), none.alias("call_id"),
                        F.lit("ok").alias("status"), "role", "text", none.alias("name"), none.alias("arguments")),
        both.where("called").select("conv_id", "turn", "level", "place", F.lit("call").alias("kind"), "call_id", status.alias("status"),
                                    F.lit("call").alias("role"), none.alias("text"), "name", "arguments"),
        both.where("answered").select("conv_id", "turn", "level", "place", F.lit("result").alias("kind"), "call_id",
                                      F.when(F.col("called"), "ok").otherwise("orphan").alias("status"), F.lit("tool").alias("role"),
                                      F.col("content").alias("text"), none.alias("name"), none.alias("arguments")),
        calls.where("apart is not null").select("conv_id", "turn", F.lit(None).cast("int").alias("level"), "place", F.lit("call").alias("kind"), "call_id",
                                                F.col("apart").alias("status"), F.lit("call").alias("role"), none.alias("text"), "name", "arguments"),
        results.where("apart is not null").select("conv_id", F.lit(None).cast("int").alias("turn"), F.lit(None).cast("int").alias("level"),
                                                  F.lit(None).cast("int").alias("place"), F.lit("result").alias("kind"), "call_id",
                                                  F.col("apart").alias("status"), F.lit("tool").alias("role"), F.col("content").alias("text"),
                                                  none.alias("name"), none.alias("arguments")),
    ]
    return functools.reduce(DataFrame.unionByName, rows).select(
        "conv_id", "turn", "level", "place", "kind", "call_id", "status", record("role", "text", "call_id", "name", "arguments").alias("record"))
