"""Tool-call linking: join calls with their results, order them, check their arguments and write canonical JSON.

Only column expressions, joins and aggregates are used.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from casetally.llm import tables

#: JSON types of schemas and how variant values name them.
TYPES = {
    "string": r"^STRING$", "integer": r"^BIGINT$", "number": r"^(BIGINT|DOUBLE|FLOAT|DECIMAL.*)$", "boolean": r"^BOOLEAN$",
    "array": r"^ARRAY.*", "object": r"^OBJECT.*", "null": r"^VOID$",
}


def call_levels(calls: DataFrame) -> DataFrame:
    """How many calls of the same turn must come before each call: conv_id, turn, call_id and level.

    `depends_on` lists ids of other calls.  Only those of the same turn count;
    earlier turns come first anyway.  Each round settles the calls whose
    dependencies are settled, so there are as many rounds as the longest chain
    has calls.  Calls in a cycle, and those that wait for one, get no level.
    """
    key = ["conv_id", "turn", "call_id"]
    own = calls.select(*key).distinct()
    needs = calls.select(*key, F.explode("depends_on").alias("needed")).distinct()
    needs = tables.saved(
        needs.join(own.withColumnRenamed("call_id", "needed"), ["conv_id", "turn", "needed"]), "call-dependencies"
    )
    settled = own.join(needs, key, "left_anti").withColumn("level", F.lit(0))
    open_calls = tables.saved(needs.select(*key).distinct(), "open-calls")
    settled = tables.saved(settled, "settled-calls")
    while not open_calls.isEmpty():
        before = settled.select("conv_id", "turn", F.col("call_id").alias("needed"), "level")
        state = needs.join(open_calls, key, "left_semi").join(before, ["conv_id", "turn", "needed"], "left")
        ready = state.groupBy(*key).agg((F.max("level") + 1).alias("level"), F.count_if(F.col("level").isNull()).alias("waiting"))
        ready = tables.saved(ready.where("waiting = 0").drop("waiting"), "ready-calls")
        if ready.isEmpty():
            break
        settled = tables.saved(settled.unionByName(ready), "settled-calls")
        open_calls = tables.saved(open_calls.join(ready, key, "left_anti"), "open-calls")
    return settled.unionByName(open_calls.withColumn("level", F.lit(None).cast("int")))


def argument_errors(arguments: Column, parameters: Column) -> Column:
    """What is wrong with a JSON object of arguments: an array of short messages, in parameter order.

    `parameters` is an array of (name, type, required); a missing one stands for
    an unknown tool, which accepts nothing.  Numbers without a fraction count as
    integers.  A null value is only right for type "null".
    """
    values = F.from_json(F.when(F.try_parse_json(arguments).isNotNull(), arguments), "map<string,variant>")
    kinds = F.transform_values(values, lambda _, v: F.coalesce(F.schema_of_variant(v), F.lit("VOID")))
    pattern = F.create_map(*[F.lit(x) for pair in TYPES.items() for x in pair])

    def error(p: Column) -> Column:
        kind = F.try_element_at(kinds, p["name"])
        fits = F.regexp_like(kind, F.coalesce(F.try_element_at(pattern, p["type"]), F.lit(".*")))
        return F.when(kind.isNull() & p["required"], F.concat(F.lit("missing "), p["name"])).when(
            ~fits, F.concat(p["name"], F.lit(" is no "), p["type"])
        )

    known = F.transform(parameters, lambda p: p["name"])
    extra = F.transform(F.array_sort(F.array_except(F.map_keys(values), known)), lambda k: F.concat(F.lit("unknown "), k))
    return (
        F.when(parameters.isNull(), F.array(F.lit("unknown tool")))
        .when(values.isNull(), F.array(F.lit("no JSON object")))
        .otherwise(F.concat(F.array_compact(F.transform(parameters, error)), extra))
    )


def link_tool_calls(calls: DataFrame, results: DataFrame, schemas: DataFrame) -> DataFrame:
    """One row for each call and for each result without a call.

    `calls` has conv_id, turn, call_id, name, arguments (JSON text) and
    depends_on (call ids); `results` conv_id, call_id and content; `schemas`
    name and parameters, an array of (name, type, required), one row per tool.
    Other columns are ignored.

    Returns conv_id, turn, level, call_id, status, errors and message.  Sorting
    a conversation by turn, level and call_id puts every call after those that
    it depends on.  status is "answered", "unanswered", "orphan" (a result whose
    call is missing) or "cyclic" (the call waits for itself).  message is the
    call with its arguments and result as JSON with sorted keys and no spaces;
    arguments that are no JSON stay text.

    Repeated rows count once.  Of different results for a call, the smallest
    content counts; different calls with one id each get that result.  Rows
    without conversation or id can't be linked: such calls are unanswered and
    such results orphans.
    """
    calls = calls.select("conv_id", "turn", "call_id", "name", "arguments", F.coalesce("depends_on", F.array().cast("array<string>")).alias("depends_on"))
    calls = tables.saved(calls.distinct(), "calls")
    answers = results.groupBy("conv_id", "call_id").agg(F.min(F.coalesce("content", F.lit(""))).alias("content"))
    levels = call_levels(calls)
    linked = calls.drop("depends_on").join(answers, ["conv_id", "call_id"], "left").join(levels, ["conv_id", "turn", "call_id"], "left")
    tools = schemas.groupBy(F.col("name")).agg(F.first("parameters").alias("parameters"))
    linked = linked.join(tools, "name", "left")
    nameless = F.col("conv_id").isNull() | F.col("turn").isNull() | F.col("call_id").isNull()
    status = (
        F.when(F.col("level").isNull() & ~nameless, "cyclic").when(F.col("content").isNull(), "unanswered").otherwise("answered")
    )
    orphans = answers.join(calls.select("conv_id", "call_id").distinct(), ["conv_id", "call_id"], "left_anti")
    arguments = F.coalesce(F.to_json(F.try_parse_json("arguments")), F.to_json(F.struct(F.col("arguments").alias("text"))))
    quoted = lambda c: F.coalesce(F.regexp_extract(F.to_json(F.struct(F.col(c).cast("string").alias("x"))), r"(?s)^\{\"x\":(.*)\}$", 1), F.lit("null"))
    either = lambda text: F.when(text == "", "null").otherwise(text)
    message = F.concat(
        F.lit('{"arguments":'), arguments, F.lit(',"id":'), either(quoted("call_id")), F.lit(',"name":'), either(quoted("name")),
        F.lit(',"result":'), either(quoted("content")), F.lit("}"),
    )
    columns = ["conv_id", "turn", "level", "call_id", "status", "errors", "message"]
    linked = linked.withColumns({"status": status, "errors": argument_errors(F.col("arguments"), F.col("parameters")), "message": message})
    lone = orphans.select(
        "conv_id", F.lit(None).cast(calls.schema["turn"].dataType).alias("turn"), F.lit(None).cast("int").alias("level"), "call_id",
        F.lit("orphan").alias("status"), F.array().cast("array<string>").alias("errors"),
        F.concat(F.lit('{"id":'), either(quoted("call_id")), F.lit(',"result":'), either(quoted("content")), F.lit("}")).alias("message"),
    )
    return linked.select(columns).unionByName(lone)
