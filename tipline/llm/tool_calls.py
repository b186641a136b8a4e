"""Chat logs with tool calls as canonical JSON lines, in plain Spark expressions.

Logs record a tool's result when it arrives, which may be late, early or never.
Here each result is joined to its call by identifier and placed after it;
calls that build on others come after those in their message, and so do their
results in the chat.  Arguments are checked
against the tools' parameters, and everything is written as JSON with sorted
keys.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tipline.llm.common import durable

# Parameter types and the type names of parsed JSON values that they accept.
JSON_TYPES = {"string": "STRING", "integer": "BIGINT", "number": r"BIGINT|DOUBLE|FLOAT|DECIMAL.*",
              "boolean": "BOOLEAN", "object": "OBJECT.*", "array": "ARRAY.*"}
Tools = dict[str, dict[str, tuple[str, bool]]]


def argument_problems(name: Column, arguments: Column, tools: Tools) -> Column:
    """What is wrong with a call's parsed arguments, as an array of phrases.

    ``tools`` gives each tool's parameters as ``{name: (type, required)}``.
    """
    given = F.transform_values(arguments.cast("map<string,variant>"),
                               lambda _, v: F.schema_of_variant(v))
    problems = F.when(~name.isin(list(tools)) | name.isNull(), F.array(F.lit("unknown tool")))
    problems = problems.when(~F.schema_of_variant(arguments).startswith("OBJECT") | arguments.isNull(),
                             F.array(F.lit("arguments are no JSON object")))
    for tool, parameters in tools.items():
        found = [F.transform(F.array_except(F.map_keys(given), F.array(*map(F.lit, parameters))),
                             lambda k: F.concat(F.lit("unknown argument "), k))]
        for key, (kind, required) in parameters.items():
            own = F.element_at(given, F.lit(key))
            checks = [F.when(~own.rlike(f"^({JSON_TYPES[kind]})$"), F.lit(f"{key} is no {kind}"))]
            if required:
                checks.append(F.when(own.isNull(), F.lit(f"{key} is missing")))
            found.append(F.array_compact(F.array(*checks)))
        problems = problems.when(name == tool, F.concat(*found))
    return problems


def call_levels(calls: DataFrame, turn: str | None = None) -> DataFrame:
    """``conv_id, id, level, place``: how many calls come before each along ``after``.

    ``place`` is the latest value of the column ``turn`` among a call and those before it.

    ``after`` names the call whose result a call uses.  Each round doubles the
    distance looked back, so long chains take few rounds, and stores only the calls
    that it still had to settle.  An unknown ``after``
    counts as none; calls that wait for each other in a circle have no level.
    """
    known = calls.select("conv_id", F.col("id").alias("after"))
    now = durable(calls.join(known.withColumn("_known", F.lit(1)), ["conv_id", "after"], "left").select(
        "conv_id", "id", F.when(F.col("_known") == 1, F.col("after")).alias("after"),
        F.coalesce("_known", F.lit(0)).cast("long").alias("level"),
        (F.col(turn) if turn else F.lit(None).cast("long")).alias("place")))
    levels, waiting = now.where("after IS NULL"), now.where("after IS NOT NULL")
    left, before = waiting.count(), None
    while left and left != before:  # a round that settles no call leaves only circles
        earlier = levels.unionByName(waiting).select(
            "conv_id", F.col("id").alias("after"), F.col("after").alias("_after"),
            F.col("level").alias("_level"), F.col("place").alias("_place"))
        now = durable(waiting.join(earlier, ["conv_id", "after"]).select(
            "conv_id", "id", F.col("_after").alias("after"), (F.col("level") + F.col("_level")).alias("level"),
            F.greatest("place", "_place").alias("place")))
        levels, waiting = levels.unionByName(now.where("after IS NULL")), now.where("after IS NOT NULL")
        left, before = waiting.count(), left
    return levels.unionByName(waiting.withColumn("level", F.lit(None).cast("long"))) \
        .select("conv_id", "id", "level", "place")


def format_chats(messages: DataFrame, tools: Tools) -> DataFrame:
    """One JSON line per message: ``conv_id, turn, place, step, line, problems``.

    ``messages`` has ``conv_id, turn, role, text``, ``tool_calls`` (an array of
    ``id, name, arguments, after``) and, for a tool's result, ``tool_call_id``.
    The order of a chat is ``place, step, turn``: messages at their own turn,
    each result right after the message with its call, or after the results that
    the call builds on if those come later.  A message's calls are written in
    that order too, circular ones last.  Arguments that are no JSON
    are written as a string of their own text.  ``problems`` names bad
    arguments, results without a call, calls without a result, repeated
    identifiers and circles.  Of calls that repeat an identifier the first is
    linked.  Rows without a chat or call identifier are kept and linked to
    nothing; null texts stay null; repeated rows stay; extra columns are left out.
    """
    parsed = messages.select("conv_id", "turn", "role", "text", "tool_call_id", F.col("tool_calls.after"), F.transform(
        F.coalesce("tool_calls", F.array().cast(messages.schema["tool_calls"].dataType)),
        lambda c: F.struct(F.coalesce(F.try_parse_json(c["arguments"]), c["arguments"].cast("variant"))
                           .alias("arguments"), c["id"].alias("id"), c["name"].alias("name"))).alias("calls"))
    every = messages.select("conv_id", "turn", F.posexplode("tool_calls").alias("at", "call")) \
        .select("conv_id", "call.id", F.struct("turn", "at", "call.after").alias("call"))
    calls = every.where("id IS NOT NULL AND conv_id IS NOT NULL").groupBy("conv_id", "id").agg(F.min("call").alias("call"), F.count(F.lit(1)).alias("n")) \
        .select("conv_id", "id", F.col("call.turn").alias("_turn"), F.col("call.after").alias("after"), "n")
    calls = durable(calls)
    answered = messages.where("tool_call_id IS NOT NULL").select(
        "conv_id", F.col("tool_call_id").alias("id")).distinct().withColumn("_answered", F.lit(True))
    state = calls.join(call_levels(calls, "_turn"), ["conv_id", "id"]).join(answered, ["conv_id", "id"], "left")
    state = durable(state.select("conv_id", "id", "_turn", "level", "place", F.array_compact(F.array(
        F.when(F.col("n") > 1, F.concat(F.lit("repeated call "), "id")),
        F.when(F.col("level").isNull(), F.concat(F.lit("circular call "), "id")),
        F.when(F.col("_answered").isNull(), F.concat(F.lit("no result for "), "id")))).alias("faults")))

    faults = state.where(F.size("faults") > 0).groupBy("conv_id", F.col("_turn").alias("turn")) \
        .agg(F.array_sort(F.flatten(F.collect_list("faults"))).alias("faults"))
    following = every.select("conv_id", "call.turn", F.col("call.after").alias("id")).distinct() \
        .join(state, ["conv_id", "id"]).groupBy("conv_id", "turn").agg(F.map_from_entries(F.collect_list(F.struct(
            "id", F.coalesce(F.col("level") + 1, F.lit(1 << 62))))).alias("following"))
    spoken = parsed.where("tool_call_id IS NULL").join(faults, ["conv_id", "turn"], "left") \
        .join(following, ["conv_id", "turn"], "left")
    order = F.array_sort(F.transform("after", lambda a, k: F.struct(
        F.coalesce(F.element_at("following", a), F.lit(0)).alias("level"), k.alias("at"))))
    spoken = spoken.withColumn("calls", F.coalesce(F.transform(order, lambda o: F.get("calls", o["at"])), "calls"))
    checks = F.flatten(F.transform("calls", lambda c: argument_problems(c["name"], c["arguments"], tools)))
    spoken = spoken.select(
        "conv_id", "turn", F.col("turn").alias("place"), F.lit(0).cast("long").alias("step"),
        F.to_json(F.struct(F.col("text").alias("content"), "role", F.when(F.size("calls") > 0, F.col("calls"))
                           .alias("tool_calls"))).alias("line"),
        F.concat(checks, F.coalesce("faults", F.array().cast("array<string>"))).alias("problems"))
    results = parsed.where("tool_call_id IS NOT NULL").join(
        state.select("conv_id", F.col("id").alias("tool_call_id"), "_turn", "level", "place"),
        ["conv_id", "tool_call_id"], "left")
    results = results.select(
        "conv_id", "turn", F.coalesce("place", "turn").alias("place"),
        (F.coalesce("level", F.lit(0)) + 1).alias("step"),
        F.to_json(F.struct(F.col("text").alias("content"), "role", "tool_call_id")).alias("line"),
        F.when(F.col("_turn").isNull(), F.array(F.lit("result without a call")))
        .otherwise(F.array().cast("array<string>")).alias("problems"))
    return spoken.unionByName(results)
