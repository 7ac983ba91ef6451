"""Chat turns with tool calls as training records: linked, ordered, checked and canonical.

Calls and results are joined by conversation and call id. A call may name an earlier call
whose result it uses; its depth is the length of that chain, found by pointer doubling, so
rounds grow with the logarithm of the longest chain and no conversation has to fit a task.
"""

from __future__ import annotations

import json
import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

TYPES = {"string": str, "integer": int, "number": (int, float), "boolean": bool, "object": dict,
         "array": list, "null": type(None)}
RECORDS = ("conv_id long, depth int, turn long, place long, call_id string, tool string, after_id string, "
           "status string, record string")


def of_type(value, kind: str) -> bool:
    """Whether a value has a JSON type; a number without a fraction is an integer too."""
    if isinstance(value, bool):
        return kind == "boolean"
    return isinstance(value, TYPES[kind]) or kind == "integer" and isinstance(value, float) and value.is_integer()


LIMITS = {
    "minimum": lambda value, limit: value >= limit, "maximum": lambda value, limit: value <= limit,
    "exclusiveMinimum": lambda value, limit: value > limit, "exclusiveMaximum": lambda value, limit: value < limit,
    "minLength": lambda value, limit: len(value) >= limit, "maxLength": lambda value, limit: len(value) <= limit,
    "pattern": lambda value, limit: re.search(limit, value) is not None,
    "minItems": lambda value, limit: len(value) >= limit, "maxItems": lambda value, limit: len(value) <= limit,
}
LIMITED = {"minLength": str, "maxLength": str, "pattern": str, "minItems": list, "maxItems": list}
CHECKED = {"type", "enum", "const", "properties", "required", "additionalProperties", "items", *LIMITS}
NOTES = {"title", "description", "default", "examples", "$schema", "$id", "$comment", "format", "deprecated"}


def check_schema(schema: dict | bool, path: str = "schema") -> None:
    """Refuse a schema with keywords that ``fault`` would not check."""
    if isinstance(schema, bool):
        return
    if unknown := sorted(set(schema) - CHECKED - NOTES):
        raise ValueError(f"{path} has the unsupported keyword {unknown[0]}")
    for name, part in schema.get("properties", {}).items():
        check_schema(part, f"{path}.{name}")
    for keyword in ("additionalProperties", "items"):
        check_schema(schema.get(keyword, True), f"{path}.{keyword}")


def fault(value, schema: dict | bool, path: str = "arguments") -> str | None:
    """What is wrong with a value under a JSON schema, or None. ``CHECKED`` lists the keywords."""
    if isinstance(schema, bool):
        return None if schema else f"{path} is not allowed"
    kinds = schema.get("type", [])
    kinds = [kinds] if isinstance(kinds, str) else kinds
    if kinds and not any(of_type(value, kind) for kind in kinds):
        return f"{path} is not of type {' or '.join(kinds)}"
    # Compared as text, since Python takes true for 1.
    if "enum" in schema and canonical(value) not in map(canonical, schema["enum"]):
        return f"{path} is not an allowed value"
    if "const" in schema and canonical(value) != canonical(schema["const"]):
        return f"{path} is not the required value"
    for keyword, holds in LIMITS.items():
        limited = isinstance(value, LIMITED.get(keyword, (int, float))) and not isinstance(value, bool)
        if keyword in schema and limited and not holds(value, schema[keyword]):
            return f"{path} breaks {keyword} {schema[keyword]}"
    if isinstance(value, dict):
        properties, others = schema.get("properties", {}), schema.get("additionalProperties", True)
        if missing := [n for n in schema.get("required", []) if n not in value]:
            return f"{path} lacks {missing[0]}"
        for name, item in value.items():
            if name not in properties and others is False:
                return f"{path} has unknown {name}"
            if problem := fault(item, properties.get(name, others), f"{path}.{name}"):
                return problem
    if isinstance(value, list) and "items" in schema:
        return next((p for i, x in enumerate(value) if (p := fault(x, schema["items"], f"{path}[{i}]"))), None)
    return None


def _plain_numbers(value):
    """The value with whole numbers as integers, so that 1 and 1.0 are written alike."""
    if isinstance(value, float) and value.is_integer():
        return int(value)
    if isinstance(value, dict):
        return {name: _plain_numbers(item) for name, item in value.items()}
    return [_plain_numbers(item) for item in value] if isinstance(value, list) else value


def canonical(value) -> str:
    """JSON with sorted keys, no spaces and unescaped text; equal values give equal strings."""
    return json.dumps(_plain_numbers(value), sort_keys=True, separators=(",", ":"), ensure_ascii=False, allow_nan=False)


def _refuse_constant(name: str):
    raise ValueError(f"{name} is not JSON")


def call_depths(calls: DataFrame, folder: str) -> DataFrame:
    """conv_id, call_id, depth and place of each call.

    Depth counts the calls before it in its chain, -1 for chains in a circle; place is the
    last turn of the call and those before it.
    """
    spark = calls.sparkSession
    turn = calls.schema["turn"].dataType.simpleString()
    schema = f"conv_id long, call_id string, above string, depth int, place {turn}"
    known = calls.select("conv_id", F.col("call_id").alias("after_id"), F.lit(1).alias("step"))
    state = calls.join(known, ["conv_id", "after_id"], "left").select(
        "conv_id", "call_id", F.when(F.col("step") == 1, F.col("after_id")).alias("above"),
        F.coalesce("step", F.lit(0)).alias("depth"), F.col("turn").alias("place"))
    rounds, most = 0, None
    while True:
        path = f"{folder}/depths-{rounds}"
        state.write.parquet(path)
        state = spark.read.schema(schema).parquet(path)
        total, open_calls = state.agg(F.count("*"), F.count("above")).first()
        most = most or total.bit_length() + 1
        if not open_calls or rounds > most:
            return state.select("conv_id", "call_id", F.when(
                F.col("above").isNull(), F.col("depth")).otherwise(-1).alias("depth"), "place")
        rounds += 1
        higher = state.select("conv_id", F.col("call_id").alias("above"), F.col("above").alias("next"),
                              F.col("depth").alias("more"), F.col("place").alias("later"))
        # Depths of circles double without end, so they stop at a bound that no chain reaches.
        state = state.join(higher, ["conv_id", "above"], "left").select(
            "conv_id", "call_id", F.col("next").alias("above"),
            F.least(F.col("depth").cast("long") + F.coalesce("more", F.lit(0)), F.lit(2**30)).cast("int").alias("depth"),
            F.greatest("place", "later").alias("place"))


def link_tool_calls(messages: DataFrame, schemas: dict[str, dict], folder: str) -> DataFrame:
    """One record per tool call or other message, in the order of turns.

    Only a call that uses one of a later turn moves: it stands right after that turn.

    ``messages`` has conv_id, turn, role (``call``, ``result`` or that of a plain message),
    call_id, tool, arguments (JSON text), after_id and content. Status is ``ok``,
    ``no result``, ``circle``, or what is wrong with the arguments; results without a call
    have status ``no call``. Of repeated calls or results with one id the first turn
    counts; those without conversation or call id are ignored. Every row with another role,
    or none, gives a record of its role and content with status ``message``. ``record`` is
    canonical JSON.
    """
    for name, schema in schemas.items():
        check_schema(schema, name)
    rows = messages.filter(F.col("conv_id").isNotNull() & F.col("call_id").isNotNull())

    def first(role: str, *columns: str) -> DataFrame:
        kept = F.min_by(F.struct("turn", *columns), F.struct("turn", *columns)).alias("first")
        return rows.filter(F.col("role") == role).groupBy(
            F.col("conv_id").cast("long").alias("conv_id"), "call_id").agg(kept).select("conv_id", "call_id", "first.*")

    first("call", "tool", "arguments", "after_id").write.parquet(f"{folder}/calls")
    calls = messages.sparkSession.read.parquet(f"{folder}/calls")
    results = first("result", "content").select(
        "conv_id", "call_id", F.col("turn").alias("result_turn"), "content", F.lit(True).alias("answered"))
    linked = (calls.withColumn("called", F.lit(True)).join(call_depths(calls, folder), ["conv_id", "call_id"])
              .join(results, ["conv_id", "call_id"], "full"))

    def check(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = [field.split()[0] for field in RECORDS.split(", ")]
        kinds = [pa.int64(), pa.int32(), pa.int64(), pa.int64(), *[pa.string()] * 5]
        for batch in batches:
            out = []
            for row in batch.to_pylist():
                if row["plain"]:
                    record = {"role": row["role"], "content": row["content"]}
                    out.append(row | {"status": "message", "record": canonical(record)})
                    continue
                arguments, status = None, "ok"
                try:
                    given = json.loads(row["arguments"] or "{}", parse_constant=_refuse_constant)
                    # Numbers beyond a double, half characters and very deep nesting can't be written.
                    canonical([[[given]]]).encode()
                    arguments = given
                except (ValueError, RecursionError):
                    status = "arguments are not JSON"
                if not row["called"]:
                    status = "no call"
                elif row["depth"] < 0:
                    status = "circle"
                elif status == "ok":
                    status = (fault(arguments, schemas[row["tool"]]) if row["tool"] in schemas else "unknown tool") or (
                        "ok" if row["answered"] else "no result")
                record = {"call": {"id": row["call_id"], "name": row["tool"], "arguments": arguments},
                          "result": row["content"]}
                out.append(row | {"status": status, "record": canonical(record)})
            yield pa.RecordBatch.from_arrays([pa.array([r[n] for r in out], k) for n, k in zip(names, kinds)], names)

    ordered = linked.select(
        "conv_id", F.coalesce("depth", F.lit(0)).alias("depth"), F.coalesce("turn", "result_turn").alias("turn"),
        F.when(F.col("depth") < 0, F.col("turn")).otherwise(F.coalesce("place", "result_turn")).alias("place"), "call_id", "tool", "after_id", "arguments", "content", F.coalesce("called", F.lit(False)).alias("called"),
        F.coalesce("answered", F.lit(False)).alias("answered"), F.lit(False).alias("plain"),
        F.lit(None).cast("string").alias("role"))
    plain = messages.filter(~F.coalesce(F.col("role").isin("call", "result"), F.lit(False))).select(
        F.col("conv_id").cast("long").alias("conv_id"), F.lit(0).alias("depth"), "turn", F.col("turn").alias("place"), "call_id",
        *(F.lit(None).cast("string").alias(c) for c in ("tool", "after_id", "arguments")), "content",
        F.lit(False).alias("called"), F.lit(False).alias("answered"), F.lit(True).alias("plain"), "role")
    # Stored before they are sorted, as sorting would read them twice.
    ordered.union(plain).mapInArrow(check, RECORDS).write.parquet(f"{folder}/records")
    records = messages.sparkSession.read.schema(RECORDS).parquet(f"{folder}/records")
    return records.orderBy("conv_id", "place", "depth", "turn", "call_id").drop("place")
