"""Link the tool calls of chats to their results, order them, check their arguments and write both as JSON.

Calls and results meet by chat and call id. Chats may use an id again: a result then belongs to the
latest turn that called with this id. A call that uses the results of others
comes one step after the last of them. Arguments are checked against the tool's parameters.
The JSON is canonical: keys in order, no blanks, the same text for the same content.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from airledger.llm.texts import saved

_ID = ["conv_id", "call_id"]
#: One call: its id, the turn that asked, and its place among the calls with this id there.
_KEY = [*_ID, "asked", "n"]
_FIRST, _LAST = -(2**63), 2**63 - 1


def canonical_json(text: Column) -> Column:
    """The same JSON with sorted keys and without blanks; null if it is not valid."""
    return F.to_json(F.try_parse_json(text))


def _asked(called: Column, *order: str) -> Column:
    """The latest turn so far that called with the row's id; the first one if all come later; null if none does."""
    ids = Window.partitionBy(*_ID)
    return F.coalesce(F.max(called).over(ids.orderBy(*order)), F.min(called).over(ids))


def pair_calls(calls: DataFrame, results: DataFrame) -> DataFrame:
    """``call`` and ``result``, one of them null if it has no partner, by chat, call id, ``asked`` and ``n``.

    Every row of both tables is in one pair. If a turn calls several times with an id, the n-th call has the n-th result.
    """
    needs = F.array_sort(F.coalesce("needs", F.array())).alias("needs")
    calls = calls.select(*_ID, F.coalesce(F.col("turn").cast("long"), F.lit(_FIRST)).alias("at"), F.struct("turn", "name", "arguments", needs).alias("call"))
    results = results.select(*_ID, F.coalesce(F.col("turn").cast("long"), F.lit(_LAST)).alias("at"), F.struct("turn", "content").alias("result"))
    rows = calls.unionByName(results, allowMissingColumns=True).dropna(subset=_ID).withColumn("answers", F.col("call").isNull())
    rows = rows.withColumn("asked", _asked(F.when(~F.col("answers"), F.col("at")), "at", "answers"))
    alike = Window.partitionBy(*_ID, "asked", "answers").orderBy(F.col("at") < F.col("asked"), "at", "call", "result")
    return rows.withColumn("n", F.row_number().over(alike)).groupBy(*_KEY).agg(
        F.first("call", True).alias("call"), F.first("result", True).alias("result")
    )


def order_calls(calls: DataFrame) -> DataFrame:
    """``key`` and ``step``: 0, or one more than the latest call that this one needs; null for calls in a circle and those that wait for them.

    ``calls`` has the ``key`` of each call and the ids it ``needs``. An id that was used again means the latest turn
    up to the call's own, and the first call there. Needs that name no call of the same chat are left aside.

    Each round lets every call that waits for a single other one wait for what that one waits for instead,
    and adds the steps between. So the way left halves, and rounds grow with the logarithm of the longest chain.
    """
    known = calls.select("key")
    needs = calls.select("key.conv_id", F.explode("needs").alias("call_id"), F.col("key.asked").alias("at"), F.col("key").alias("user"))
    # a call that needs its own id means an earlier turn
    needs = needs.distinct().withColumn("side", F.when(F.col("call_id") == F.col("user.call_id"), 0).otherwise(2))
    named = needs.select(*_ID).distinct()
    named = known.filter("key.n = 1").select("key.*").join(named, _ID, "left_semi").select(*_ID, F.col("asked").alias("at"), F.lit(1).alias("side"))
    needs = named.unionByName(needs, allowMissingColumns=True).withColumn("asked", _asked(F.when(F.col("side") == 1, F.col("at")), "at", "side"))
    needs = needs.filter("user is not null and asked is not null").withColumn("n", F.lit(1))
    waits = _simplified(saved(needs.select(F.col("user").alias("key"), F.struct(*_KEY).alias("on")), "tool-needs"))
    most = calls.count()
    state = known.join(waits, "key", "left").select("key", F.lit(0).cast("long").alias("least"), F.coalesce("waits", F.array()).alias("waits"))
    before = None
    while True:
        state = saved(state, "tool-steps")
        left = state.filter("size(waits) > 0").agg(F.bit_xor(F.xxhash64("key", "waits"))).first()[0]
        if left is None or left == before:  # all are placed, or those left wait for each other in several ways
            break
        before, state = left, _nearer(state, most)
    placed = (F.size("waits") == 0) & (F.col("least") <= most)
    return state.select("key", F.when(placed, F.col("least").cast("int")).alias("step"))


def _simplified(waits: DataFrame) -> DataFrame:
    """``key`` and ``waits``, the calls it waits for, each as ``on`` and ``steps``, without those that do not matter for the order.

    Calls with the same needs have the same step, so one of them stands for all. A need that the latest
    need has itself comes earlier anyway. So calls that use all results of the last turn, or of all turns, wait for one call only.
    """
    alike = waits.groupBy("key").agg(F.array_sort(F.collect_set("on")).alias("all"))
    first = alike.groupBy("all").agg(F.min("key").alias("first"))
    first = alike.join(first, "all").select(F.col("key").alias("on"), "first")
    waits = waits.join(first, "on", "left").select("key", F.coalesce("first", "on").alias("on")).distinct()
    waits = saved(waits, "tool-needs")
    latest = waits.groupBy("key").agg(F.max_by("on", F.struct("on.asked", "on")).alias("latest"))
    implied = waits.filter("key <> on").select(F.col("key").alias("latest"), "on")
    waits = waits.join(latest, "key").join(implied, ["latest", "on"], "left_anti")
    return waits.groupBy("key").agg(F.collect_list(F.struct("on", F.lit(1).cast("long").alias("steps"))).alias("waits"))


def _nearer(state: DataFrame, most: int) -> DataFrame:
    """The calls with what is known after another round: ``least``, the steps before them so far, and what they wait for.

    A way of more than ``most`` steps goes in a circle; it counts as one more than that.
    """
    waits = state.select(F.col("key").alias("user"), F.explode("waits").alias("w")).select("user", "w.*")
    on = state.select(F.col("key").alias("on"), F.col("least").alias("on_least"), F.col("waits").alias("next"))
    single, done = F.get("next", F.lit(0)), F.size("next") == 0
    steps = F.when(F.size("next") == 1, F.col("steps") + single["steps"]).otherwise(F.col("steps"))
    endless = steps > most
    moved = waits.join(on, "on").select(
        "user",
        F.when(~done & ~endless, F.when(F.size("next") == 1, single["on"]).otherwise(F.col("on"))).alias("on"),
        steps.alias("steps"),
        F.when(endless, most + 1).otherwise(F.least(F.col("on_least") + F.col("steps"), F.lit(most + 1))).alias("found"),
    )
    moved = moved.groupBy("user", "on").agg(F.max("steps").alias("steps"), F.max("found").alias("found"))
    waiting = F.collect_list(F.when(F.col("on").isNotNull(), F.struct("on", "steps")))
    moved = moved.groupBy(F.col("user").alias("key")).agg(F.max("found").alias("found"), F.array_sort(waiting).alias("now"))
    return state.join(moved, "key", "left").select(
        "key", F.greatest("least", "found").alias("least"), F.coalesce("now", F.array()).alias("waits"))


def argument_problems(arguments: Column, parameters: Column) -> Column:
    """What is wrong with a call's arguments, as a list of texts; empty if nothing is.

    ``parameters`` maps each name to its ``type`` (string, integer, number, boolean, array or object) and whether it is ``required``.
    """
    given = F.from_json(F.to_json(F.try_parse_json(arguments)), "map<string,variant>")
    given = F.when(F.startswith(F.schema_of_variant(F.try_parse_json(arguments)), F.lit("OBJECT")), given)
    kind = lambda v: F.regexp_extract(F.schema_of_variant(v), "^[A-Z]+", 0)
    types = {"string": ["STRING"], "integer": ["BIGINT"], "number": ["BIGINT", "DECIMAL", "DOUBLE"], "boolean": ["BOOLEAN"], "array": ["ARRAY"], "object": ["OBJECT"]}
    fits = F.create_map(*(x for name, kinds in types.items() for x in (F.lit(name), F.array(*map(F.lit, kinds)))))
    missing = F.filter(
        F.map_keys(parameters), lambda p: parameters[p]["required"] & ~F.coalesce(F.map_contains_key(given, p), F.lit(False))
    )
    unknown = F.filter(F.map_keys(given), lambda a: ~F.map_contains_key(parameters, a))
    wrong = F.filter(
        F.map_keys(given),
        lambda a: F.map_contains_key(parameters, a)
        & ~F.coalesce(F.array_contains(F.try_element_at(fits, F.try_element_at(parameters, a)["type"]), kind(F.try_element_at(given, a))), F.lit(False)),
    )
    said = lambda text, names: F.transform(F.array_sort(names), lambda n: F.concat(F.lit(text), n))
    return (
        F.when(parameters.isNull(), F.array(F.lit("unknown tool")))
        .when(given.isNull(), F.array(F.lit("arguments are not a JSON object")))
        .otherwise(F.concat(said("missing: ", missing), said("unknown: ", unknown), said("wrong type: ", wrong)))
    )


def link_tool_calls(calls: DataFrame, results: DataFrame, tools: DataFrame) -> DataFrame:
    """One row per call, with its result, its place and both as canonical JSON, and one per result without a call.

    ``calls``: ``conv_id``, ``call_id``, ``turn``, ``name``, ``arguments`` (JSON) and ``needs`` (call ids).
    ``results``: ``conv_id``, ``call_id``, ``turn`` and ``content``. ``tools``: ``name``, ``parameter``, ``type`` and ``required``.
    Returns ``conv_id``, ``step``, ``turn``, ``call_id``, ``status``, ``problems``, ``call`` and ``result``; a chat reads in the order of the first four.
    ``status`` is ``linked``, ``no result``, ``no call``, ``circular``, or ``repeated result`` if the calls it could belong to have
    theirs already. Arguments that are not JSON stay text. Rows without a chat or call id belong to nothing and are left out.
    """
    pairs = saved(pair_calls(calls, results), "tool-calls").withColumn("key", F.struct(*_KEY))
    steps = order_calls(pairs.filter("call is not null").select("key", "call.needs"))
    tools = tools.dropna(subset=["name", "parameter"]).groupBy("name", "parameter").agg(
        F.min("type").alias("type"), F.coalesce(F.bool_or("required"), F.lit(False)).alias("required")
    )
    entries = F.collect_list(F.struct("parameter", F.struct("type", "required")))
    tools = saved(tools.groupBy("name").agg(F.map_from_entries(entries).alias("parameters")), "tool-parameters")
    linked = (
        pairs.select(
            "key", *_ID, "asked", F.coalesce("call.turn", "result.turn").alias("turn"), "call.name", "call.arguments", "result.content",
            F.col("call").isNotNull().alias("called"), F.col("result").isNotNull().alias("answered"),
        )
        .join(steps, "key", "left")
        .join(tools, "name", "left")
    )
    status = (
        F.when(~F.col("called"), F.when(F.col("asked").isNull(), "no call").otherwise("repeated result"))
        .when(F.col("step").isNull(), "circular").when(~F.col("answered"), "no result").otherwise("linked")
    )
    call = F.struct(
        F.coalesce(F.try_parse_json("arguments"), F.col("arguments").cast("variant")).alias("arguments"),
        F.col("call_id").alias("id"), "name", F.lit("tool_call").alias("type"),
    )
    result = F.struct(F.coalesce("content", F.lit("")).alias("content"), F.col("call_id").alias("id"), F.lit("tool_result").alias("type"))
    return linked.select(
        "conv_id",
        "step",
        "turn",
        "call_id",
        status.alias("status"),
        F.when(F.col("called"), argument_problems(F.col("arguments"), F.col("parameters"))).alias("problems"),
        F.when(F.col("called"), F.to_json(call)).alias("call"),
        F.when(F.col("answered"), F.to_json(result)).alias("result"),
    )
