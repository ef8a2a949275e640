"""Chat records with tool calls: link calls to results, order them, check arguments, write JSON.

Messages carry their calls and results as JSON text. Calls and results meet in a hash join on the
conversation and the call's identifier, and each becomes a row of its own, so that a conversation of
any length never has to fit in one task.
"""

from __future__ import annotations

import json
from collections.abc import Iterator
from typing import Any

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


CALLS = "struct<tool_calls: array<struct<id: string, name: string, arguments: string>>, content: string>"
RESULT = "struct<tool_call_id: string, content: string>"
TYPES = {
    "string": str, "integer": int, "number": (int, float), "boolean": bool, "array": list, "object": dict, "null": type(None),
}


def canonical_json(value: Any) -> str:
    """JSON text that is the same for equal values: sorted keys, no spaces, letters unescaped.

    A number without a fraction is written as an integer, however it was given.
    """

    def plain(x: Any) -> Any:
        if isinstance(x, float) and x.is_integer() and abs(x) < 2**53:
            return int(x)
        if isinstance(x, dict):
            return {k: plain(v) for k, v in x.items()}
        return [plain(v) for v in x] if isinstance(x, list) else x

    return json.dumps(plain(value), sort_keys=True, separators=(",", ":"), ensure_ascii=False)


def problems(value: Any, schema: dict, at: str = "$") -> list[str]:
    """How a value breaks a JSON schema: type, enum, bounds, required and unknown properties, items."""
    names = schema.get("type", [])
    allowed = [TYPES[n] for n in ([names] if isinstance(names, str) else names)]
    fits = lambda kind: isinstance(value, kind) and not (isinstance(value, bool) and kind is not bool)
    if allowed and not any(map(fits, allowed)):
        return [f"{at}: not {names}"]
    found = []
    if "enum" in schema and value not in schema["enum"]:
        found.append(f"{at}: not one of the choices")
    if isinstance(value, (int, float)) and not isinstance(value, bool):
        if value < schema.get("minimum", value) or value > schema.get("maximum", value):
            found.append(f"{at}: out of bounds")
    if isinstance(value, dict):
        known = schema.get("properties", {})
        found += [f"{at}.{k}: missing" for k in schema.get("required", []) if k not in value]
        for k, v in sorted(value.items()):
            if k in known:
                found += problems(v, known[k], f"{at}.{k}")
            elif schema.get("additionalProperties") is False:
                found.append(f"{at}.{k}: unknown")
    if isinstance(value, list) and "items" in schema:
        found += [p for i, v in enumerate(value) for p in problems(v, schema["items"], f"{at}[{i}]")]
    return found


def references(value: Any) -> list[str]:
    """Identifiers of the calls whose results the arguments ask for, as ``{"result_of": id}``."""
    if isinstance(value, dict):
        own = [value["result_of"]] if isinstance(value.get("result_of"), str) else []
        return own + [r for v in value.values() for r in references(v)]
    return [r for v in value for r in references(v)] if isinstance(value, list) else []


def _checked(calls: DataFrame, schemas: dict[str, dict]) -> DataFrame:
    """Add ``error`` (null if the arguments are valid), ``needs`` and canonical ``arguments``."""

    def check(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            errors, needs, texts = [], [], []
            for name, text in zip(batch.column("name").to_pylist(), batch.column("arguments").to_pylist(), strict=True):
                try:
                    value = json.loads(text or "{}")
                except ValueError:
                    errors.append("arguments are not JSON")
                    needs.append([])
                    texts.append(json.dumps(text, ensure_ascii=False))
                    continue
                wrong = problems(value, schemas[name]) if name in schemas else ["unknown tool"]
                errors.append("; ".join(wrong) or None)
                needs.append(sorted(set(references(value))))
                texts.append(canonical_json(value))
            columns = dict(zip(batch.schema.names, batch.columns, strict=True)) | {
                "arguments": pa.array(texts, pa.string()), "error": pa.array(errors, pa.string()), "needs": pa.array(needs, pa.list_(pa.string())),
            }
            yield pa.RecordBatch.from_arrays(list(columns.values()), list(columns))

    fields = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in calls.schema.fields)
    return calls.mapInArrow(check, f"{fields}, error string, needs array<string>")


def _needed(calls: DataFrame) -> DataFrame:
    """``(call, need)``: each call and those whose results it asks for; needs that name no call are left out.

    Where an identifier is used again, the last call before the asking one is meant, or else the first.
    """
    named = calls.where("conv_id IS NOT NULL AND id IS NOT NULL").select("conv_id", "id", "turn", "at", F.col("call").alias("need"), F.lit(None).cast("bigint").alias("call"))
    asking = calls.where("conv_id IS NOT NULL").select("conv_id", F.explode("needs").alias("id"), "turn", "at", F.lit(None).cast("bigint").alias("need"), "call")
    same_id = Window.partitionBy("conv_id", "id").orderBy("turn", "at", F.col("call").desc_nulls_last())
    before = F.last("need", ignorenulls=True).over(same_id.rowsBetween(Window.unboundedPreceding, Window.currentRow))
    first = F.first("need", ignorenulls=True).over(same_id.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing))
    return named.union(asking).select("call", F.coalesce(before, first).alias("need")).where("call IS NOT NULL AND need IS NOT NULL")


def _levels(calls: DataFrame) -> DataFrame:
    """``(call, level)``: 0 for calls that need no other, else one above the highest needed.

    One round per level; calls in a circle have no level.
    """
    edges = _needed(calls).checkpoint()
    done = calls.select("call").join(edges.select("call").distinct(), "call", "anti").withColumn("level", F.lit(0))
    levels, open_edges, level = done, edges, 0
    while not open_edges.isEmpty():
        left = open_edges.join(done.select(F.col("call").alias("need")), "need", "anti").checkpoint()
        level += 1
        done = open_edges.select("call").distinct().join(left.select("call").distinct(), "call", "anti")
        done = done.withColumn("level", F.lit(level)).checkpoint()
        if done.isEmpty():
            break
        levels, open_edges = levels.union(done), left
    return levels


def link_tool_calls(messages: DataFrame, schemas: dict[str, dict]) -> DataFrame:
    """One row for each message, call and result that has no call, as canonical JSON.

    ``messages`` has ``conv_id``, ``turn``, ``role`` and ``text``. An assistant's text may be an
    object with ``tool_calls`` (each with ``id``, ``name`` and ``arguments``, an object as text) and
    ``content``, a tool's one with ``tool_call_id`` and ``content``; any other text is a plain
    message. Content beside calls is a message of its own. ``schemas`` gives each tool's arguments
    as a JSON schema.

    Returns ``conv_id``, ``turn``, ``level``, ``kind`` (message, call or result), ``id``, ``status``
    (of calls: linked or unanswered; of results: orphan), ``error`` and ``json``. In the order of
    ``conv_id``, ``level``, ``turn`` each call follows those whose results it needs; calls that need
    each other have no level. Where a conversation uses an identifier again, its first result
    belongs to its first call, the second to the second, and so on. Null texts are empty messages;
    calls and results without ``conv_id`` or identifier are returned, but never linked.
    """
    read = messages.select(
        "conv_id", "turn", "role", F.coalesce("text", F.lit("")).alias("text"),
        F.when(F.col("role") == "assistant", F.from_json("text", CALLS)).alias("asked"),
        F.when(F.col("role") == "tool", F.from_json("text", RESULT)).alias("result"),
    )
    calls = read.select("conv_id", "turn", F.posexplode("asked.tool_calls").alias("at", "own")).select("conv_id", "turn", "at", "own.*")
    calls = _checked(calls, schemas).withColumn("call", F.monotonically_increasing_id()).checkpoint()
    calls = calls.join(_levels(calls), "call", "left").drop("call", "needs")
    results = read.where("result.tool_call_id IS NOT NULL").select(
        "conv_id", F.col("turn").alias("result_turn"), F.col("result.tool_call_id").alias("id"), "result.content", F.lit(True).alias("answered")
    )
    usable = F.col("conv_id").isNotNull() & F.col("id").isNotNull()
    nth = lambda *order: F.row_number().over(Window.partitionBy("conv_id", "id").orderBy(*order))
    joined = (
        calls.where(usable).withColumn("nth", nth("turn", "at", "name", "arguments"))
        .join(results.where(usable).withColumn("nth", nth("result_turn", "content")), ["conv_id", "id", "nth"], "full")
        .unionByName(calls.where(~usable), allowMissingColumns=True)
        .unionByName(results.where(~usable), allowMissingColumns=True)
    )

    text_of = lambda c: F.expr(f"substring(to_json(array({c})), 2, length(to_json(array({c}))) - 2)")
    quoted = lambda c: F.when(F.col(c).isNull(), "null").otherwise(text_of(c))
    call = F.concat(
        F.lit('{"arguments":'), "arguments", F.lit(',"id":'), quoted("id"), F.lit(',"name":'), quoted("name"),
        F.when(F.col("answered"), F.concat(F.lit(',"result":'), quoted("content"))).otherwise(""), F.lit("}"),
    )
    is_call = F.col("arguments").isNotNull()
    linked = joined.select(
        "conv_id", F.when(is_call, F.col("turn")).otherwise(F.col("result_turn")).alias("turn"), F.when(is_call, F.col("level")).otherwise(0).alias("level"),
        F.when(is_call, "call").otherwise("result").alias("kind"), "id",
        F.when(~is_call, "orphan").when(F.col("answered"), "linked").otherwise("unanswered").alias("status"), "error",
        F.when(is_call, call).otherwise(F.concat(F.lit('{"id":'), quoted("id"), F.lit(',"result":'), quoted("content"), F.lit("}"))).alias("json"),
    )
    plain = read.withColumn("text", F.when(F.col("asked.tool_calls").isNull(), F.col("text")).otherwise(F.col("asked.content")))
    plain = plain.where("result.tool_call_id IS NULL AND (text IS NOT NULL OR size(asked.tool_calls) = 0)").select(
        "conv_id", "turn", F.lit(0).alias("level"), F.lit("message").alias("kind"), F.lit(None).cast("string").alias("id"),
        F.lit(None).cast("string").alias("status"), F.lit(None).cast("string").alias("error"),
        F.concat(F.lit('{"content":'), quoted("text"), F.lit(',"role":'), quoted("role"), F.lit("}")).alias("json"),
    )
    return plain.unionByName(linked)
