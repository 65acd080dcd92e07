"""Tool calls of conversations, linked to their results and put in order.

Calls and results meet in a hash join on conversation and call id.  A call may
take an earlier result as an argument, written ``{"$result": "<call id>"}``; its
step is then one more than the last step it waits for.  Sorting a conversation
by step, turn and id puts every call after those that it needs.  The steps come
from rounds of joins, so that no conversation has to fit into one task.

Arguments are checked against the tool's JSON schema, and every call is written
as canonical JSON: sorted keys, no white space, one spelling for each number.
"""

from __future__ import annotations

import json
import math
from collections.abc import Iterator, Mapping
from typing import Any

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from bazaar.operators.staging import stored
from bazaar.session import work_dir

REFERENCE = "$result"
KEY = ["conv_id", "call_id"]
TYPES: dict[str, tuple[type, ...]] = {
    "object": (dict,), "array": (list,), "string": (str,), "boolean": (bool,), "null": (type(None),),
    "integer": (int,), "number": (int, float)}


def is_reference(value: Any) -> bool:
    return isinstance(value, dict) and value.keys() == {REFERENCE} and isinstance(value[REFERENCE], str)


def references(value: Any) -> Iterator[str]:
    if is_reference(value):
        yield value[REFERENCE]
    elif isinstance(value, dict | list):
        for part in value.values() if isinstance(value, dict) else value:
            yield from references(part)


def _object(pairs: list[tuple[str, Any]]) -> dict[str, Any]:
    found = dict(pairs)
    if len(found) < len(pairs):
        raise ValueError("repeated key")
    return found


def _number(digits: str) -> int | float:
    value = float(digits)
    if math.isinf(value):
        raise ValueError("number out of range")
    return int(value) if value.is_integer() and abs(value) < 2 ** 53 else value


def _no_constant(name: str) -> None:
    raise ValueError(f"{name} is not JSON")


def parse(text: str) -> Any:
    """The value of a JSON text; 1.0 and 1 are the same.  Repeated keys, NaN and
    lone surrogates are errors."""
    value = json.loads(text, object_pairs_hook=_object, parse_float=_number, parse_constant=_no_constant)
    canonical(value).encode()
    return value


def canonical(value: Any) -> str:
    return json.dumps(value, sort_keys=True, separators=(",", ":"), ensure_ascii=False)


def schema_errors(value: Any, schema: Mapping[str, Any], at: str = "arguments") -> Iterator[str]:
    """What is wrong with a value by type, enum, minimum, maximum, items, properties,
    required and additionalProperties.  A reference may stand for any value."""
    if is_reference(value):
        return
    kinds = schema.get("type", [])
    kinds = [kinds] if isinstance(kinds, str) else kinds
    if kinds and not any(isinstance(value, TYPES[k]) and (k == "boolean" or not isinstance(value, bool))
                         for k in kinds):
        yield f"{at}: not of type {' or '.join(kinds)}"
        return
    if "enum" in schema and value not in schema["enum"]:
        yield f"{at}: not an allowed value"
    if isinstance(value, int | float) and not isinstance(value, bool):
        if not schema.get("minimum", value) <= value <= schema.get("maximum", value):
            yield f"{at}: out of range"
    if isinstance(value, list):
        for i, part in enumerate(value):
            yield from schema_errors(part, schema.get("items", {}), f"{at}[{i}]")
    if isinstance(value, dict):
        known = schema.get("properties", {})
        yield from (f"{at}.{name}: missing" for name in schema.get("required", []) if name not in value)
        for name, part in value.items():
            if name in known:
                yield from schema_errors(part, known[name], f"{at}.{name}")
            elif schema.get("additionalProperties") is False:
                yield f"{at}.{name}: unknown"


def checked(schemas: Mapping[str, Mapping[str, Any]]) -> Column:
    """From columns name and arguments: canonical arguments, the calls they refer to, and errors."""
    def check(name: str | None, arguments: str | None) -> dict[str, Any]:
        if name not in schemas:
            errors, schema = ["unknown tool"], {}
        else:
            errors, schema = [], schemas[name]
        try:
            value = parse("{}" if arguments is None else arguments)
            return {"arguments": canonical(value), "needs": sorted(set(references(value))),
                    "errors": errors + sorted(schema_errors(value, {"type": "object"} | dict(schema)))}
        except (ValueError, RecursionError):
            return {"arguments": None, "needs": [], "errors": [*errors, "arguments: not valid JSON"]}

    kind = pa.struct([("arguments", pa.string()), ("needs", pa.list_(pa.string())), ("errors", pa.list_(pa.string()))])

    @F.arrow_udf("struct<arguments: string, needs: array<string>, errors: array<string>>")
    def check_all(names: pa.Array, arguments: pa.Array) -> pa.Array:
        return pa.array([check(n.as_py(), a.as_py()) for n, a in zip(names, arguments, strict=True)], kind)

    return check_all("name", "arguments")


@F.arrow_udf(StringType())
def record(ids: pa.Array, names: pa.Array, arguments: pa.Array, results: pa.Array) -> pa.Array:
    """A call and its result as canonical JSON; arguments are so already."""
    rows = zip(ids, names, arguments, results, strict=True)
    return pa.array([f'{{"arguments":{a.as_py() or "null"},"id":{canonical(i.as_py())},'
                     f'"name":{canonical(n.as_py())},"result":{canonical(r.as_py())}}}' for i, n, a, r in rows],
                    pa.string())


def _further(rows: DataFrame, ways: DataFrame) -> DataFrame:
    """``rows`` (conv_id, call_id, needed, far) with the needed call replaced by where its way leads."""
    ways = ways.select("conv_id", F.col("call_id").alias("needed"), F.col("needed").alias("next"), F.col("far").alias("more"))
    return rows.join(ways, ["conv_id", "needed"], "left").select(
        *KEY, F.coalesce("next", "needed").alias("needed"), (F.col("far") + F.coalesce("more", F.lit(0))).alias("far"))


def steps(needs: DataFrame) -> DataFrame:
    """(conv_id, call_id, step) of every call in ``needs`` (conv_id, call_id, needed).

    A call that needs itself, directly or through others, or that waits for such
    a call, has no step.

    Calls that need one other call form chains.  Every round doubles the length of the
    way that is known, so a few rounds reach the end of any chain.  Only calls that
    need several others are then placed one after the other.
    """
    spark, needs = needs.sparkSession, stored(needs.distinct(), "needs")
    single = needs.groupBy(KEY).agg(F.count("*").alias("n"), F.min("needed").alias("needed")).where("n = 1")
    ways = stored(single.select(*KEY, "needed", F.lit(1).alias("far")), "ways")
    longest = ways.groupBy("conv_id").count().agg(F.max("count")).first()[0] or 0
    for _ in range(longest.bit_length()):
        ways = stored(_further(ways, ways), "ways")

    several = needs.join(ways.select(KEY), KEY, "left_anti").withColumn("far", F.lit(1))
    waiting = stored(_further(several, ways).withColumn("at", F.lit(None).cast("int")), "waiting")
    ends = ways.select("conv_id", "needed").unionByName(waiting.select("conv_id", "needed")).distinct()
    placed = (ends.withColumnRenamed("needed", "call_id").join(needs.select(KEY), KEY, "left_anti")
              .withColumn("step", F.lit(0)))
    # One folder for all rounds keeps the plan short.
    folder, schema, n = work_dir(spark, "steps"), placed.schema, 0
    while True:
        placed.write.parquet(f"{folder}/{n}")
        placed = spark.read.schema(schema).parquet(f"{folder}/{n}")
        if placed.isEmpty():
            break
        known = placed.select("conv_id", F.col("call_id").alias("needed"), "step")
        waiting = stored(waiting.join(placed.select(KEY), KEY, "left_anti").join(known, ["conv_id", "needed"], "left").select(
            *KEY, "needed", "far", F.coalesce("at", F.col("step") + F.col("far")).alias("at")), "waiting")
        placed = (waiting.groupBy(KEY).agg(F.max("at").alias("step"), F.count_if(F.col("at").isNull()).alias("open"))
                  .where("open = 0").drop("open"))
        n += 1
    found = spark.read.schema(schema).option("recursiveFileLookup", "true").parquet(folder)
    chained = ways.join(found.withColumnRenamed("call_id", "needed"), ["conv_id", "needed"]).select(
        *KEY, (F.col("step") + F.col("far")).alias("step"))
    return needs.select(KEY).distinct().join(found.unionByName(chained), KEY, "left")


def link_calls(calls: DataFrame, results: DataFrame, schemas: Mapping[str, Mapping[str, Any]]) -> DataFrame:
    """One row for each call and for each result without one.

    ``calls`` has conv_id, turn, call_id, name and arguments (JSON text), ``results``
    conv_id, turn, call_id and content; other columns are ignored.  Returns

    conv_id, call_id, turn, name, status (linked, no_result or no_call), step,
    errors (none if the call may be used) and record (canonical JSON).

    Of several calls with one id in a conversation the first counts, by turn,
    name and arguments; so it is with results.  Calls and results that lack
    conv_id or call_id are linked with nothing and kept as they are.  Null
    arguments are an empty object, and a null content is the result null.
    """
    def first(rows: DataFrame, *fields: str) -> DataFrame:
        rows = rows.select(*KEY, F.struct("turn", *fields).alias("row"))
        named = F.col("conv_id").isNotNull() & F.col("call_id").isNotNull()
        return (rows.where(named).groupBy(KEY).agg(F.min("row").alias("row"))
                .unionByName(rows.where(~named)))

    made = (first(calls, "name", "arguments").select(*KEY, "row.*").withColumn("check", checked(schemas))
            .select(*KEY, "turn", "name", "check.*"))
    made = stored(made, "calls")
    answered = first(results, "content").select(*KEY, F.col("row").alias("answer"))

    asked = made.select(*KEY, F.explode("needs").alias("needed")).where("conv_id IS NOT NULL AND call_id IS NOT NULL")
    known = made.select("conv_id", F.col("call_id").alias("needed"), F.lit(True).alias("known"))
    asked = stored(asked.join(known, ["conv_id", "needed"], "left"), "needs")
    lost = asked.where("known IS NULL").groupBy(KEY).agg(
        F.array_sort(F.collect_set(F.concat(F.lit("unknown call "), "needed"))).alias("lost"))
    order = steps(asked.where("known").select(*KEY, "needed")).withColumn("waits", F.lit(True))

    none = F.array().cast("array<string>")

    def if_true(condition: Column, error: str) -> Column:
        return F.when(condition, F.array(F.lit(error))).otherwise(none)

    linked = (made.withColumn("called", F.lit(True)).join(answered, KEY, "full")
              .join(lost, KEY, "left").join(order, KEY, "left"))
    called, answer = F.col("called").isNotNull(), F.col("answer").isNotNull()
    return linked.select(
        *KEY, F.coalesce("turn", "answer.turn").alias("turn"), "name",
        F.when(called & answer, "linked").when(called, "no_result").otherwise("no_call").alias("status"),
        F.when(called, F.when(F.col("waits"), F.col("step")).otherwise(0)).alias("step"),
        F.concat(F.coalesce("errors", none), F.coalesce("lost", none),
                 if_true(F.col("waits") & F.col("step").isNull(), "circular reference"),
                 if_true(~called, "no call"), if_true(called & ~answer, "no result"),
                 if_true(F.col("answer.turn") < F.col("turn"), "result before call")).alias("errors"),
        record("call_id", "name", "arguments", "answer.content").alias("record"))
