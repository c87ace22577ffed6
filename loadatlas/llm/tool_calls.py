"""Link tool calls to their results, order and validate them, and write canonical JSON.

Calls and results meet in a hash join on their identifier. A call may name an
earlier call whose result it builds on; its depth in that chain orders calls
so that every call follows what it needs. Depths come from pointer doubling:
each round doubles the known part of every chain, so even a chain of millions
takes some twenty rounds. Everything is a DataFrame expression.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loadatlas.llm.components import stored

# Parameters of each tool: name -> (JSON type, required).
Schemas = dict[str, dict[str, tuple[str, bool]]]


def _json_type(value: Column) -> Column:
    """JSON schema type of a variant value."""
    kind = F.schema_of_variant(value)
    return (F.when(kind == "VOID", "null").when(kind == "BOOLEAN", "boolean").when(kind == "STRING", "string")
            .when(kind == "BIGINT", "integer").when(kind.startswith("ARRAY"), "array")
            .when(kind.startswith("OBJECT"), "object").otherwise("number"))


def _problems(name: Column, arguments: Column, schemas: Schemas) -> Column:
    """What is wrong with a call's arguments, in alphabetical order; empty if nothing is."""
    given = F.from_json(arguments, "map<string, variant>")
    checks = F.lit(None).cast("array<string>")
    for tool, parameters in sorted(schemas.items()):
        found = [F.transform(F.array_except(F.map_keys(given), F.array(*map(F.lit, parameters))),
                             lambda k: F.concat(F.lit("unknown argument "), k))]
        for parameter, (kind, required) in parameters.items():
            value = F.try_element_at(given, F.lit(parameter))
            accepted = [kind, "integer"] if kind == "number" else [kind]
            wrong = F.when(~_json_type(value).isin(accepted), F.lit(f"{parameter} is not of type {kind}"))
            missing = F.when(value.isNull(), F.lit(f"{parameter} is missing")) if required else F.lit(None)
            found.append(F.array(F.coalesce(missing, F.when(value.isNotNull(), wrong))))
        checks = F.when(name == tool, F.array_sort(F.array_compact(F.concat(*found)))).otherwise(checks)
    is_object = F.coalesce(F.schema_of_variant(F.try_parse_json(arguments)).startswith("OBJECT"), F.lit(False))
    return (F.when(~is_object, F.array(F.lit("arguments are not a JSON object")))
            .otherwise(F.coalesce(checks, F.array(F.lit("unknown tool")))))


def _depths(calls: DataFrame) -> DataFrame:
    """``call_id`` and ``depth``: how many calls come before it in its chain; null if that is circular."""
    chain = stored(calls.groupBy("call_id").agg(F.min("after").alias("up")), "calls")
    known = chain.select(F.col("call_id").alias("up"), F.lit(True).alias("known"))
    # A reference to a call that isn't there starts a chain.
    chain = stored(chain.join(known, "up", "left").select(
        "call_id", F.when(F.col("known"), F.col("up")).alias("up"),
        F.when(F.col("known"), 1).otherwise(0).cast("long").alias("depth")), "calls")
    rounds = max(chain.count(), 1).bit_length()  # any chain without a circle ends by then
    while rounds and chain.where("up is not null").limit(1).count():
        above = chain.select(F.col("call_id").alias("up"), F.col("up").alias("next"), F.col("depth").alias("more"))
        chain = stored(chain.join(above, "up", "left").select(
            "call_id", F.col("next").alias("up"), (F.col("depth") + F.coalesce("more", F.lit(0))).alias("depth")),
            "calls")
        rounds -= 1
    return chain.select("call_id", F.when(F.col("up").isNull(), F.col("depth")).alias("depth"))


def link_tool_calls(calls: DataFrame, results: DataFrame, schemas: Schemas) -> DataFrame:
    """One row per call, and one per result without a call.

    ``calls`` has ``call_id``, ``turn``, ``name``, ``arguments`` (JSON text)
    and ``after`` (a call it builds on, or null); ``results`` has ``call_id``,
    ``turn`` and ``content``. Returns ``call_id``, ``turn``, ``depth`` (sort
    by it, then by turn, for a topological order), ``status`` (``linked``,
    ``no result``, ``no call``), ``problems`` and ``message``, the canonical
    JSON: sorted keys, no white space. Of several results with one id, that
    of the first turn counts, ties going to the smaller text. Repeated calls
    are all returned. Null ids link to nothing; circular chains have no depth.
    """
    answers = (results.where("call_id is not null").groupBy("call_id")
               .agg(F.min(F.struct("turn", F.coalesce("content", F.lit("")).alias("content"))).alias("answer")))
    linked = calls.select("call_id", "turn", "name", "arguments", F.lit(True).alias("called")).join(
        answers, "call_id", "full").join(_depths(calls.where("call_id is not null")), "call_id", "left")
    lost = results.where("call_id is null").select(
        "call_id", "turn", F.lit(None).cast("string").alias("name"), F.lit(None).cast("string").alias("arguments"),
        F.lit(None).cast("boolean").alias("called"),
        F.struct("turn", F.coalesce("content", F.lit("")).alias("content")).alias("answer"),
        F.lit(None).cast("long").alias("depth"))
    rows = linked.unionByName(lost)
    status = (F.when(F.col("called").isNull(), "no call").when(F.col("answer").isNull(), "no result")
              .otherwise("linked"))
    parsed = F.try_parse_json("arguments")
    message = F.to_json(F.struct(
        parsed.alias("arguments"), F.when(parsed.isNull(), F.col("arguments")).alias("arguments_text"),
        F.col("call_id").alias("id"), "name", F.col("answer.content").alias("result")))
    return rows.select(
        "call_id", F.coalesce("turn", "answer.turn").alias("turn"), "depth", status.alias("status"),
        F.when(F.col("called"), _problems(F.col("name"), F.coalesce("arguments", F.lit("")), schemas))
        .otherwise(F.array().cast("array<string>")).alias("problems"), message.alias("message"))
