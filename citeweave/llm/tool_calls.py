"""Link tool calls with their results, order them, check their arguments and write them as JSON."""

from __future__ import annotations

import json

import pandas as pd
from pyspark.sql import DataFrame, SparkSession, functions as F

from citeweave.operators.frames import RoundStore

_TYPES = {"string": str, "integer": int, "number": (int, float), "boolean": bool, "array": list, "object": dict, "null": type(None)}


def canonical(value) -> str:
    """JSON with sorted keys and no blanks; raises ValueError for what JSON or UTF-8 can't hold."""
    text = json.dumps(value, sort_keys=True, separators=(",", ":"), ensure_ascii=False, allow_nan=False)
    text.encode("utf-8")                                # half of a surrogate pair fails here
    return text


def _no_constant(name: str):
    raise ValueError(f"{name} isn't JSON")


def schema_error(value, schema: dict | bool, at: str = "$") -> str | None:
    """The first way in which a value departs from a JSON schema: type, enum, required,
    properties, additionalProperties and items are checked; ``true`` allows all and ``false`` nothing."""
    if isinstance(schema, bool):
        return None if schema else f"{at}: not expected"
    kinds = schema.get("type")
    if kinds:
        kinds = [kinds] if isinstance(kinds, str) else kinds
        if not any(isinstance(value, _TYPES[k]) and not (isinstance(value, bool) and k in ("integer", "number")) for k in kinds):
            return f"{at}: not of type {' or '.join(kinds)}"
    if "enum" in schema and value not in schema["enum"]:
        return f"{at}: not an allowed value"
    if isinstance(value, dict):
        known = schema.get("properties", {})
        for name in schema.get("required", ()):
            if name not in value:
                return f"{at}.{name}: missing"
        for name in sorted(value):
            if name in known:
                if error := schema_error(value[name], known[name], f"{at}.{name}"):
                    return error
            elif schema.get("additionalProperties", True) is False:
                return f"{at}.{name}: not expected"
    if isinstance(value, list) and "items" in schema:
        return next((e for k, item in enumerate(value) if (e := schema_error(item, schema["items"], f"{at}[{k}]"))), None)
    return None


def check_arguments(arguments: str | None, schema: str | None) -> tuple[str | None, object]:
    """The first fault of a call's arguments, if any, and their value; what isn't usable JSON stays text."""
    try:
        value = json.loads(arguments or "", parse_constant=_no_constant)
        canonical(value)
    except RecursionError:
        return "$: nested too deeply", arguments
    except UnicodeEncodeError:
        return "$: half a character", arguments
    except ValueError:
        return "$: not JSON", arguments
    if schema is None:
        return "unknown tool", value
    try:
        return schema_error(value, json.loads(schema)), value
    except (ValueError, KeyError, TypeError, AttributeError, RecursionError):       # not JSON, an unknown type or a wrong form
        return "unusable schema", value


def _serialise(batches):
    for batch in batches:
        out = []
        for call_id, name, arguments, schema, result in zip(*(batch[c] for c in ("call_id", "name", "arguments", "schema", "result"))):
            error, value = check_arguments(arguments, schema)
            out.append((error, canonical({"id": call_id, "name": name, "arguments": value, "result": result})))
        yield batch[["conv_id", "turn", "call_id", "depth", "linked"]].assign(
            error=pd.array([e for e, _ in out], "string"), json=pd.array([text for _, text in out], "string"))


def link_tool_calls(spark: SparkSession, calls: DataFrame, results: DataFrame, schemas: DataFrame) -> DataFrame:
    """Join each call with its result and put the calls in an order that respects dependencies.

    ``calls`` has conv_id, turn, call_id, name, arguments (JSON text) and after (ids of calls whose
    results it uses, or null); ``results`` has conv_id, call_id, turn and text; ``schemas`` has name
    and schema, a JSON schema as text.  Returns one row per distinct call id of a conversation: conv_id,
    turn, call_id, depth, linked, error and json.  Sorting a conversation by depth, turn and call_id
    puts every call after those it depends on; calls in or behind a dependency cycle have depth null.
    Of repeated calls or results the earliest counts.  A call without a result isn't linked; calls
    and results without an id are ignored, and so are dependencies on unknown calls.  Arguments that
    aren't JSON, hold ``NaN`` or half a surrogate pair, or are nested too deeply stay text, and ``error``
    says so, as it does for a schema that can't be used.  An empty table gives an empty result.
    """
    store = RoundStore(spark, "tool-calls", keep=2)
    key = ["conv_id", "call_id"]
    first = calls.where("call_id is not null and conv_id is not null").groupBy(*key).agg(
        F.min(F.struct("turn", "name", "arguments", F.array_sort(F.coalesce("after", F.array().cast("array<string>"))).alias("after"))).alias("c"))
    known = store.put(first.select(*key, "c.*"), pin=True)
    answers = results.where("call_id is not null").groupBy(*key).agg(F.min(F.struct("turn", "text")).alias("r"))
    ids = known.select("conv_id", F.col("call_id").alias("needs"))
    waits = store.put(known.select(*key, F.explode(F.array_distinct("after")).alias("needs")).join(ids, ["conv_id", "needs"]))
    levels = store.put(known.select(*key).join(waits, key, "left_anti").withColumn("depth", F.lit(0)), pin=True)
    latest, depth = levels, 0
    while waits.limit(1).count() and latest.limit(1).count():
        depth += 1
        done = latest.select("conv_id", F.col("call_id").alias("needs"))
        left = store.put(waits.join(done, ["conv_id", "needs"], "left_anti"))
        latest = store.put(waits.select(*key).distinct().join(left, key, "left_anti").withColumn("depth", F.lit(depth)), pin=True)
        levels, waits = levels.unionByName(latest), left
    rows = (known.join(levels, key, "left").join(answers, key, "left")
            .join(schemas.groupBy("name").agg(F.min("schema").alias("schema")), "name", "left")
            .select("conv_id", "turn", "call_id", "depth", F.col("r").isNotNull().alias("linked"), "name", "arguments", "schema",
                    F.col("r.text").alias("result")))
    return store.finish(rows.mapInPandas(
        _serialise, "conv_id long, turn long, call_id string, depth int, linked boolean, error string, json string"))
