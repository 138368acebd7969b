"""Chat messages with tool calls, linked, put in order and written as canonical JSON."""

from __future__ import annotations

import json
import re
from collections.abc import Iterator
from typing import Any

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmetrics.llm.storage import stored

_HALF_PAIR = re.compile("[\ud800-\udfff]")
_TYPES: dict[str, Any] = {"object": dict, "array": list, "string": str, "boolean": bool, "null": type(None),
                          "integer": int, "number": (int, float)}


def problems(value: Any, schema: dict[str, Any], at: str = "arguments") -> Iterator[str]:
    """What in a JSON value breaks a JSON schema (type, enum, properties, required, additionalProperties, items)."""
    kinds = schema.get("type", [])
    kinds = [kinds] if isinstance(kinds, str) else kinds
    if kinds and not any(isinstance(value, _TYPES[kind]) and not (isinstance(value, bool) and kind in ("integer", "number"))
                         for kind in kinds):
        yield f"{at} is not of type {' or '.join(kinds)}"
        return
    if "enum" in schema and value not in schema["enum"]:
        yield f"{at} is not one of the allowed values"
    if isinstance(value, dict):
        known = schema.get("properties", {})
        yield from (f"{at}.{name} is missing" for name in schema.get("required", []) if name not in value)
        for name, inner in value.items():
            if name in known:
                yield from problems(inner, known[name], f"{at}.{name}")
            elif schema.get("additionalProperties") is False:
                yield f"{at}.{name} is unknown"
    if isinstance(value, list) and "items" in schema:
        for i, inner in enumerate(value):
            yield from problems(inner, schema["items"], f"{at}[{i}]")


def canonical(value: Any) -> str:
    """JSON with sorted keys and no blanks, so equal values are equal strings.

    Half a surrogate pair, which UTF-8 cannot hold, becomes a replacement character.
    """
    return _HALF_PAIR.sub("\ufffd", json.dumps(value, sort_keys=True, separators=(",", ":"), ensure_ascii=False))


def _parsed(arguments: str) -> Any:
    """A JSON value that can be written again; ValueError for anything else, NaN and infinity included."""
    def refuse(constant: str) -> None:
        raise ValueError(constant)

    try:
        value = json.loads(arguments, parse_constant=refuse)
        json.dumps([value, value])  # a value at the limit of nesting could be read but not written
        return value
    except RecursionError:
        raise ValueError("nested too deeply") from None


def _ordered_calls(calls: DataFrame) -> DataFrame:
    """Calls with ``ready`` and ``depth``, by which each sorts after the calls it uses.

    ``ready`` is the latest turn among the call and all it uses, ``depth`` the
    longest chain of uses below it; both are null for calls that use each other
    in a circle or use a call that does not exist.
    """
    key = ["conv_id", "call_id"]
    uses = calls.where(F.size("uses") > 0)
    done = stored(calls.where(F.size("uses") <= 0).select(*key, F.col("turn").alias("ready"), F.lit(0).alias("depth")))
    waiting = stored(uses.select(*key, "turn", F.array_distinct("uses").alias("uses")))
    parts = [done]
    while not waiting.isEmpty():
        known = parts[0]
        for part in parts[1:]:
            known = known.union(part)
        used = known.withColumnsRenamed({"call_id": "used", "ready": "used_ready", "depth": "used_depth"})
        next_ready = stored(
            waiting.select(*key, "turn", F.size("uses").alias("n"), F.explode("uses").alias("used"))
            .join(used, ["conv_id", "used"]).groupBy(*key, "turn", "n")
            .agg(F.count("*").alias("found"), F.max("used_ready").alias("latest"), F.max("used_depth").alias("deepest"))
            .where("found = n").select(*key, F.greatest("turn", "latest").alias("ready"), (F.col("deepest") + 1).alias("depth")))
        if next_ready.isEmpty():
            parts.append(waiting.select(*key, F.lit(None).cast("bigint"), F.lit(None).cast("int")))
            break
        parts.append(next_ready)
        waiting = stored(waiting.join(next_ready, key, "left_anti"))
    out = parts[0]
    for part in parts[1:]:
        out = out.union(part)
    return out


def format_tool_calls(messages: DataFrame, schemas: dict[str, dict[str, Any]]) -> DataFrame:
    """One canonical JSON message per row, with calls and results linked and in a working order.

    ``messages`` has ``conv_id, turn, role, text, call_id, tool, arguments`` (JSON)
    and ``uses`` (ids of calls whose results the arguments need).  An assistant row
    with a ``call_id`` is a call, a tool row its result; both are joined by
    conversation and id.  The first call of an id counts, by turn and then
    arguments.  Rows without a conversation are linked with nothing.

    Returns ``conv_id, ready, depth, turn`` (sort by these: calls follow what they
    use, results follow their call), ``role, status`` and ``message``.  ``status``
    is ``ok``, or what is wrong: ``no result``, ``no call``, ``repeated call``,
    ``unknown tool``, ``circular``, ``no conversation``, or the first problem with the arguments.
    """
    rows = messages.select(
        "conv_id", F.coalesce("turn", F.lit(0)).cast("bigint").alias("turn"), "role", "text", "call_id", "tool", "arguments",
        F.coalesce("uses", F.array().cast("array<string>")).alias("uses"))
    is_call = F.coalesce((F.col("role") == "assistant") & F.col("call_id").isNotNull(), F.lit(False))
    is_result = F.coalesce((F.col("role") == "tool") & F.col("call_id").isNotNull(), F.lit(False))
    first = (rows.where(is_call & F.col("conv_id").isNotNull()).groupBy("conv_id", "call_id")
             .agg(F.min(F.struct("turn", "arguments", "tool", "uses")).alias("c")).select("conv_id", "call_id", "c.*"))
    answered = rows.where(is_result).select("conv_id", "call_id").distinct().withColumn("answered", F.lit(True))
    calls = (_ordered_calls(first).join(first.select("conv_id", "call_id", F.col("turn").alias("call_turn"),
                                                     F.col("arguments").alias("call_arguments")), ["conv_id", "call_id"])
             .join(answered, ["conv_id", "call_id"], "left").withColumn("called", F.lit(True)))
    linked = (rows.withColumn("kind", F.when(is_call, "call").when(is_result, "result").otherwise("plain"))
              .withColumn("link", F.when(F.col("kind") != "plain", F.col("call_id")))
              .join(calls.withColumnRenamed("call_id", "link"), ["conv_id", "link"], "left"))
    repeated = (F.col("turn") != F.col("call_turn")) | ~F.col("arguments").eqNullSafe(F.col("call_arguments"))
    status = (F.when(F.col("conv_id").isNull(), "no conversation").when(F.col("kind") == "plain", "ok").when(F.col("called").isNull(), "no call")
              .when(F.col("kind") == "result", "ok").when(repeated, "repeated call")
              .when(F.col("ready").isNull(), "circular").when(F.col("answered").isNull(), "no result").otherwise("ok"))
    step = F.coalesce(F.col("depth") * 2 + F.when(F.col("kind") == "result", 1).otherwise(0), F.lit(0))
    placed = linked.select(
        "conv_id", F.greatest("turn", "ready").alias("ready"), step.cast("int").alias("depth"), "turn", "role",
        status.alias("status"), "kind", "text", "call_id", "tool", "arguments")

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            states, out = [], []
            for role, state, kind, text, call_id, tool, arguments in zip(*(c.to_pylist() for c in batch.columns[4:])):
                message: dict[str, Any] = {"role": role, "content": text}
                if kind == "result":
                    message["tool_call_id"] = call_id
                elif kind == "call":
                    try:
                        value = _parsed(arguments or "{}")
                        wrong = next(problems(value, schemas[tool]), None) if tool in schemas else "unknown tool"
                    except ValueError:
                        value, wrong = arguments, "arguments are not JSON"
                    message["tool_calls"] = [{"id": call_id, "name": tool, "arguments": value}]
                    state = wrong if wrong and state in ("ok", "no result") else state
                states.append(state)
                out.append(canonical(message))
            yield pa.RecordBatch.from_arrays([*batch.columns[:5], pa.array(states, pa.string()), pa.array(out, pa.string())],
                                             names=[*batch.schema.names[:5], "status", "message"])

    kind = messages.schema["conv_id"].dataType.simpleString()
    return placed.mapInArrow(
        write, f"conv_id {kind}, ready bigint, depth int, turn bigint, role string, status string, message string")
