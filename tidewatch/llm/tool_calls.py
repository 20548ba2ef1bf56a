"""Link the tool calls of chats with their results and write them as canonical JSON.

Calls and results meet in a hash join on conversation and call id. Arguments are
checked against the schema of their tool. An argument ``{"$result": "<id>"}`` uses the
result of another call; calls get a step number such that every call comes after
those whose results it uses. Steps are settled in rounds, each a join of the calls
still waiting with those settled last, so a conversation may be of any length.
"""

from __future__ import annotations

import json
from collections.abc import Iterator
from functools import lru_cache

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StringType, StructField

from tidewatch.llm.frames import saved, with_computed

KINDS = {
    "string": lambda v: isinstance(v, str),
    "integer": lambda v: isinstance(v, int) and not isinstance(v, bool),
    "number": lambda v: isinstance(v, int | float) and not isinstance(v, bool),
    "boolean": lambda v: isinstance(v, bool),
    "array": lambda v: isinstance(v, list),
    "object": lambda v: isinstance(v, dict),
    "null": lambda v: v is None,
}


def canonical(value: object) -> str:
    """JSON with sorted keys, no blanks between tokens, and text as it is."""
    return json.dumps(value, sort_keys=True, separators=(",", ":"), ensure_ascii=False)


def _no_constant(name: str) -> None:
    raise ValueError(f"{name} is not JSON")


def parsed(text: str | None) -> object:
    """The JSON value of a text; ValueError for anything else, also for NaN, lone surrogates and too deep nesting."""
    try:
        value = json.loads(text or "", parse_constant=_no_constant)
        canonical(value).encode()
        return value
    except RecursionError as e:
        raise ValueError("nested too deeply") from e


def used_results(value: object) -> list[str]:
    """Ids of the calls whose results a value uses."""
    if isinstance(value, dict):
        if set(value) == {"$result"} and isinstance(value["$result"], str):
            return [value["$result"]]
        value = list(value.values())
    return [i for v in value for i in used_results(v)] if isinstance(value, list) else []


def violations(value: object, schema: dict, path: str = "") -> list[str]:
    """Where a value breaks a schema of ``type``, ``properties``, ``required``, ``additionalProperties``, ``items`` and ``enum``."""
    if used_results(value) and isinstance(value, dict) and set(value) == {"$result"}:
        return []  # known only once the other call has run
    at, kinds = path or "arguments", schema.get("type", [])
    kinds = [kinds] if isinstance(kinds, str) else kinds
    if kinds and not any(KINDS[k](value) for k in kinds if k in KINDS):
        return [f"{at}: not of type {' or '.join(kinds)}"]
    out = [] if "enum" not in schema or value in schema["enum"] else [f"{at}: not an allowed value"]
    if isinstance(value, dict):
        known = schema.get("properties", {})
        out += [f"{at}: {name} is missing" for name in schema.get("required", []) if name not in value]
        for name in sorted(value):
            if name in known:
                out += violations(value[name], known[name], f"{path}.{name}" if path else name)
            elif schema.get("additionalProperties") is False:
                out.append(f"{at}: {name} is unknown")
    if isinstance(value, list) and "items" in schema:
        for i, item in enumerate(value):
            out += violations(item, schema["items"], f"{at}[{i}]")
    return out


@lru_cache(maxsize=1024)
def _schema(text: str) -> dict:
    return json.loads(text)


def checked_call(arguments: str | None, schema: str | None) -> tuple[str | None, list[str], list[str]]:
    """Canonical arguments, what is wrong with them, and the ids of the calls they use."""
    try:
        value = parsed(arguments)
    except ValueError:
        return None, ["arguments: not JSON"], []
    wrong = ["tool is unknown"] if schema is None else violations(value, {"type": "object"} | _schema(schema))
    return canonical(value), wrong, sorted(set(used_results(value)))


def call_steps(calls: DataFrame) -> DataFrame:
    """``conv_id``, ``call_id`` and ``step`` of the calls that can be ordered; calls in a cycle, or after one, have no row.

    A call that uses no known call has step 0, any other one more than the last
    call it uses. The number of rounds is that of the longest chain of uses.
    """
    key = ["conv_id", "call_id"]
    uses = calls.select(*key, F.explode("uses").alias("used")).join(
        calls.select("conv_id", F.col("call_id").alias("used")), ["conv_id", "used"]
    )
    waiting = saved(uses, "call-uses")
    settled = calls.select(*key).join(waiting, key, "left_anti").withColumn("step", F.lit(0))
    fresh = saved(settled, "call-steps")
    done, step = fresh, 0
    while not fresh.isEmpty():
        step += 1
        before = waiting.select(*key).distinct()
        waiting = saved(
            waiting.join(fresh.select("conv_id", F.col("call_id").alias("used")), ["conv_id", "used"], "left_anti"), "call-uses"
        )
        fresh = saved(before.join(waiting, key, "left_anti").withColumn("step", F.lit(step)), "call-steps")
        done = done.unionByName(fresh)
    return done


def link_tool_calls(messages: DataFrame, tools: DataFrame) -> DataFrame:
    """One row for every call and for every result without a call.

    ``messages`` has ``conv_id``, ``turn``, ``text``, ``tool_calls`` (array of ``id``, ``name``,
    ``arguments`` as JSON text) and ``tool_call_id`` (set on a result). ``tools`` has
    ``name`` and ``parameters``, a JSON schema; the smallest one counts if a name is
    repeated. Returns ``conv_id``, ``call_id``, ``step``, ``turn``, ``problems`` and ``record``; a
    conversation in the order of ``step``, ``turn``, ``call_id`` never uses a result before
    it is there. ``record`` is the call with its arguments and result as canonical
    JSON, null when the arguments are no JSON or the call is missing. ``step`` is null
    for calls that use each other in a circle. The first call and the first result of
    an id count, so repeated rows change nothing. Rows without a conversation or a
    call id are left out.
    """
    key = ["conv_id", "call_id"]
    calls = (
        messages.select("conv_id", "turn", F.explode("tool_calls").alias("call"))
        .where("conv_id IS NOT NULL AND call.id IS NOT NULL").groupBy("conv_id", F.col("call.id").alias("call_id"))
        .agg(F.min(F.struct("turn", "call.name", "call.arguments")).alias("call")).select(*key, "call.*")
    )
    schemas = tools.where("parameters IS NOT NULL").groupBy("name").agg(F.min("parameters").alias("parameters"))
    fields = [
        StructField("arguments", StringType()), StructField("problems", ArrayType(StringType())),
        StructField("uses", ArrayType(StringType())),
    ]

    def check(batch: pa.RecordBatch) -> dict[str, pa.Array]:
        rows = [checked_call(a.as_py(), s.as_py()) for a, s in zip(batch.column("arguments"), batch.column("parameters"), strict=True)]
        kinds = (pa.string(), pa.list_(pa.string()), pa.list_(pa.string()))
        return {f.name: pa.array([r[i] for r in rows], kinds[i]) for i, f in enumerate(fields)}

    calls = saved(with_computed(calls.join(schemas, "name", "left"), fields, check), "checked-calls")
    results = (
        messages.where("conv_id IS NOT NULL AND tool_call_id IS NOT NULL").groupBy("conv_id", F.col("tool_call_id").alias("call_id"))
        .agg(F.min(F.struct(F.col("turn").alias("result_turn"), F.col("text").alias("result"))).alias("answer")).select(*key, "answer.*")
    )
    linked = calls.join(call_steps(calls), key, "left").withColumn("called", F.lit(True)).join(results, key, "full")
    late = F.col("result_turn") < F.col("turn")
    found = F.filter(
        F.array(
            F.when(F.col("called").isNull(), "call is missing"),
            F.when(F.col("called") & F.col("result_turn").isNull() & F.col("result").isNull(), "result is missing"),
            F.when(late, "result comes before the call"),
            F.when(F.col("called") & F.col("step").isNull(), "calls use each other"),
        ),
        lambda p: p.isNotNull(),
    )
    linked = linked.select(
        *key, "step", F.coalesce("turn", "result_turn").alias("turn"), "name", "arguments", "result",
        F.concat(F.coalesce("problems", F.array().cast("array<string>")), found).alias("problems"),
    )

    def write(batch: pa.RecordBatch) -> dict[str, pa.Array]:
        lines = []
        for id_, name, arguments, result in zip(
            *(batch.column(c).to_pylist() for c in ("call_id", "name", "arguments", "result")), strict=True
        ):
            whole = None if arguments is None else {"arguments": json.loads(arguments), "id": id_, "name": name, "result": result}
            lines.append(None if whole is None else canonical(whole))
        return {"record": pa.array(lines, pa.string())}

    return with_computed(linked, [StructField("record", StringType())], write).select(
        *key, "step", "turn", "problems", "record"
    )
