"""Training lines for conversations with tool calls, in an order in which every call can be made."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemark.sources.tables import stored_copy

# Argument types as schemas name them, and the types that the JSON parser reports for them.
JSON_TYPES = {"string": "STRING", "integer": "BIGINT", "number": "BIGINT|DOUBLE|DECIMAL.*", "boolean": "BOOLEAN",
              "array": "ARRAY.*", "object": "OBJECT.*"}
LONGEST = 1 << 60  # no chain is this long; circles, which add up without end, stop here


# A whole string, which stays as it is, or the zeros after a whole number's point.
WHOLE_AS_FRACTION = r'("[^"\\]*+(?:\\.[^"\\]*+)*+")|(?<=\d)\.0++(?=[],}]|$)'


def canonical_json(text: Column) -> Column:
    """The same JSON value with sorted keys, no spaces and whole numbers without a point; null if ``text`` is not valid JSON.

    1, 1.0 and 1e0 are all written as 1.  Whole numbers that were written with an exponent keep one from ten million on.
    """
    return F.regexp_replace(F.to_json(F.try_parse_json(text)), WHOLE_AS_FRACTION, "$1")


def argument_fault(name: Column, arguments: Column, schemas: dict[str, dict]) -> Column:
    """What is wrong with a call's arguments, or null.

    ``schemas`` maps a tool's name to its arguments: ``{"query": {"type":
    "string", "required": True}}``.  Arguments beyond the schema are faults too.
    """
    value = F.try_parse_json(arguments)
    fault = F.when(value.isNull() | ~F.schema_of_variant(value).startswith("OBJECT"), "arguments are no JSON object")
    for tool, fields in schemas.items():
        for field, rule in fields.items():
            kind = F.schema_of_variant(F.try_variant_get(value, f"$.{field}", "variant"))
            kind = F.when(kind == "VOID", None).otherwise(kind)
            if rule.get("required"):
                fault = fault.when((name == tool) & kind.isNull(), f"{field} is missing")
            fault = fault.when((name == tool) & ~kind.rlike(f"^(?:{JSON_TYPES[rule['type']]})$"),
                               f"{field} is no {rule['type']}")
        known = F.array(*[F.lit(f) for f in fields]).cast("array<string>")
        extra = F.array_except(F.json_object_keys(arguments), known)
        fault = fault.when((name == tool) & (F.size(extra) > 0), F.concat(F.get(extra, F.lit(0)), F.lit(" is unknown")))
    return fault.when(~F.coalesce(name.isin(*schemas), F.lit(False)), "tool is unknown")


def call_places(calls: DataFrame) -> DataFrame:
    """``conv_id``, ``call_id``, ``depth`` and ``ready``; both are null on or behind a circle.

    ``depth`` is the longest chain of calls that must come before, ``ready``
    the last turn among the call's own and those of all calls and results that
    it rests on.  ``calls`` has one row for each id, with its ``turn``, the
    turn ``answered`` of its last result, and the array ``after_id`` of the
    calls whose results it uses.

    A call's row without ``up`` holds what is known so far, its other rows the
    calls still to look at.  Every round replaces each of these by what it
    rests on, if that is settled or a single call.  So a chain of a million
    calls takes 20 rounds, also if it forks and joins; calls woven more
    densely take up to a round for each level.
    """
    calls = stored_copy(calls.select("conv_id", "call_id", "after_id", "turn", "answered"), "calls")
    waits = F.col("up").isNotNull()

    def merged(rows: DataFrame) -> DataFrame:
        return stored_copy(rows.groupBy("conv_id", "call_id", "up").agg(
            F.max("depth").alias("depth"), F.max("ready").alias("ready")), "calls")

    def by_call(state: DataFrame) -> DataFrame:
        part = F.struct("up", "depth", "ready")
        return state.groupBy("conv_id", "call_id").agg(
            F.count("up").alias("_open"), F.max(F.when(~waits, part)).alias("_known"), F.max(F.when(waits, part)).alias("_next"))

    own = calls.select("conv_id", "call_id", F.lit(None).cast("string").alias("up"), F.lit(0).cast("long").alias("depth"),
                       F.col("turn").alias("ready"))
    used = calls.select("conv_id", F.col("call_id").alias("up"), F.lit(1).cast("long").alias("depth"), F.col("answered").alias("ready"))
    links = calls.select("conv_id", "call_id", F.explode("after_id").alias("up")).join(used, ["conv_id", "up"])
    state, open_before = merged(own.unionByName(links)), None
    while (still_open := state.where(waits).count()) and still_open != open_before:
        open_before = still_open
        above = by_call(state).withColumnRenamed("call_id", "up")
        met = state.where(waits).join(above, ["conv_id", "up"])
        stays = met.where("_open > 1").select(*state.columns)
        steps = F.when(F.col("_open") == 1, F.array("_known", "_next")).otherwise(F.array("_known"))
        moved = met.where("_open <= 1").withColumn("_step", F.explode(steps)).select(
            "conv_id", "call_id", F.col("_step.up").alias("up"),
            F.least(F.col("depth") + F.col("_step.depth"), F.lit(LONGEST)).alias("depth"),
            F.greatest("ready", "_step.ready").alias("ready"))
        state = merged(state.where(~waits).union(stays).union(moved))
    settled = lambda name: F.when(F.col("_open") == 0, F.col(f"_known.{name}")).alias(name)
    return by_call(state).select("conv_id", "call_id", settled("depth"), settled("ready"))


def format_tool_calls(messages: DataFrame, schemas: dict[str, dict]) -> DataFrame:
    """One JSON line for each message, with calls and results linked by their identifier.

    ``messages`` has ``conv_id``, ``turn``, ``role``, ``text``, ``call_id``,
    ``after_id`` (the call whose result a call uses, or an array of several),
    ``name`` and ``arguments``.  A row with a name is a call, one with role
    ``tool`` is a result, every other one is plain text.  Returns ``conv_id``,
    ``turn``, ``ready``, ``depth``, ``status`` and ``line``.  Sorted by ready,
    depth, turn and line, a conversation keeps its order, but calls and results
    wait for the results that they rest on (see ``call_places``).  Plain text
    stands at its own turn, behind all that was complete by then.

    Status: ``text``; ``linked``, ``unanswered``, ``invalid`` or ``circular``
    for calls; ``linked`` or ``orphan`` for results.  Of several calls with one
    id the first counts, the others are ``repeated``; a call may have several
    results.  Rows stay apart, so a conversation may be of any length.  Nulls
    are written as JSON leaves them out: the key is absent.
    """
    one = F.struct("turn", "name", "arguments")
    messages = messages.select("conv_id", "turn", "role", "text", "call_id", "after_id", "name", "arguments")
    is_call, is_result = F.col("name").isNotNull(), F.col("name").isNull() & F.coalesce(F.col("role") == "tool", F.lit(False))
    after = F.col("after_id") if dict(messages.dtypes)["after_id"].startswith("array") else F.array("after_id")
    calls = messages.where(is_call & F.col("call_id").isNotNull()).groupBy("conv_id", "call_id").agg(
        F.min(one).alias("_first"), F.min_by(after, one).alias("after_id"))
    answered = messages.where(is_result).groupBy("conv_id", "call_id").agg(
        F.count(F.lit(1)).alias("_results"), F.max("turn").alias("answered"))
    calls = calls.join(answered, ["conv_id", "call_id"], "left").withColumn("turn", F.col("_first.turn"))
    facts = calls.drop("after_id", "turn").join(call_places(calls), ["conv_id", "call_id"]).select(
        "conv_id", "call_id", "_first", "depth", "ready", "_results", F.lit(True).alias("_called"))
    rows = messages.join(facts, ["conv_id", "call_id"], "left")
    fault = F.when(is_call, argument_fault(F.col("name"), F.col("arguments"), schemas))
    status = (
        F.when(is_result, F.when(F.col("_called"), "linked").otherwise("orphan"))
        .when(~is_call, "text")
        .when(~one.eqNullSafe(F.col("_first")) & F.col("_called"), "repeated")
        .when(fault.isNotNull(), "invalid")
        .when(F.col("_called") & F.col("depth").isNull(), "circular")
        .when(F.col("_results") > 0, "linked").otherwise("unanswered")
    )
    parts = {
        "after": F.when(is_call, F.col("after_id")), "arguments": F.when(is_call, F.coalesce(
            F.try_parse_json(canonical_json(F.col("arguments"))), F.try_parse_json(F.to_json(F.struct("arguments"))))),
        "content": F.col("text"), "fault": fault, "id": F.when(is_call | is_result, F.col("call_id")),
        "name": F.col("name"), "role": F.col("role"),
    }
    line = F.to_json(F.struct(*[value.alias(key) for key, value in parts.items()]))
    ready = F.when(is_call | is_result, F.greatest("turn", "ready")).otherwise(F.col("turn"))
    return rows.select("conv_id", "turn", ready.alias("ready"), F.coalesce("depth", F.lit(0)).alias("depth"),
                       status.alias("status"), line.alias("line"))
