"""Convert conversation logs with tool calls into ordered, validated, canonical JSON. No Python runs on executors.

A log has the columns ``conv_id, turn, role, text, call_id, tool, depends_on``. In a row with the role
``tool_call``, ``text`` holds the arguments as JSON and ``depends_on`` lists the ids of the calls it depends on.
A row with the role ``tool`` is the result of the call with the same id. All other rows are plain messages.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    array_join,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    count_if,
    explode,
    floor,
    isnull,
    lit,
    monotonically_increasing_id,
    size,
    sort_array,
    struct,
    to_json,
    try_parse_json,
    when,
    xxhash64,
)

from clickloom.llm.dependencies import compute_dependency_levels
from clickloom.llm.json_schema import find_schema_violations
from clickloom.operators.ordered import CountBefore, prepare_ordered_scan
from clickloom.runtime import checkpointed, written

CALL, RESULT = "tool_call", "tool"


def link_tool_calls(log: DataFrame, tools: DataFrame) -> DataFrame:
    """Link calls to their results and return ``conv_id, position, turn, role, call_id, faults, json`` per log row.

    ``position`` is the zero-based index within a conversation, ordered by turn. A call is placed after all its
    dependencies and is immediately followed by its result. ``tools(tool, parameters)`` holds each tool's
    JSON Schema as a string. ``json`` has recursively sorted keys, no extra whitespace and no null fields.

    No rows are dropped; ``faults`` lists each row's validation errors. For a call: ``malformed_arguments``,
    ``unknown_tool``, each schema violation, ``missing_result``, ``repeated_call``, ``unknown_dependency``
    and ``cyclic`` (the call stays at its original turn). For a result: ``orphan_result`` and ``repeated_result``.
    Rows with a null ``conv_id`` form one conversation, null turns sort first, a null ``call_id`` never matches,
    and ties within a turn are broken by content.
    """
    is_call = col("role") == CALL
    is_result = col("role") == RESULT
    join_key = when(
        (is_call | is_result) & col("call_id").isNotNull(), _call_key(col("call_id"))
    )
    rows = log.select(
        "conv_id",
        "turn",
        "role",
        "text",
        "call_id",
        "tool",
        "depends_on",
        join_key.alias("call"),
    )
    keyed_rows = rows.where("call IS NOT NULL")
    schemas = tools.groupBy("tool").agg(
        F.max("parameters").alias("parameters"), lit(True).alias("is_known")
    )
    # Spark can split a skewed id or tool partition when joining to a materialized side, but not to an aggregate.
    linked = (
        keyed_rows.join(
            checkpointed(_build_call_links(keyed_rows)).hint("shuffle_hash"), "call"
        )
        .unionByName(rows.where("call IS NULL"), allowMissingColumns=True)
        .join(written(schemas), "tool", "left")
        .withColumn("arguments", when(is_call, try_parse_json("text")))
    )
    validated = linked.select(
        "conv_id",
        "turn",
        "role",
        "call_id",
        _find_validation_errors().alias("faults"),
        _to_canonical_json().alias("json"),
        when(col("calls") > 0, col("ready")).otherwise(col("turn")).alias("ready"),
        "depth",
        is_result.alias("is_result"),
    )
    materialized = written(
        validated.withColumns(
            {"content": xxhash64("json"), "row": monotonically_increasing_id()}
        )
    )
    ordered = prepare_ordered_scan(
        materialized,
        ["conv_id"],
        ["ready", "depth", "call_id", "is_result", "turn", "content", "row"],
    )
    numbered = ordered.scan(position=CountBefore()).rows
    return numbered.select(
        "conv_id", "position", "turn", "role", "call_id", "faults", "json"
    )


def build_transcripts(linked: DataFrame, messages_per_part: int = 1000) -> DataFrame:
    """Build ``{"messages": [...]}`` transcripts and return ``conv_id, part, n_messages, n_calls, n_faulty, json``.

    Conversations longer than ``messages_per_part`` are split into parts, so none has to fit in a single task.
    """
    messages = array_join(
        sort_array(collect_list(struct("position", "json")))["json"], ","
    )
    return linked.groupBy(
        "conv_id", floor(col("position") / messages_per_part).alias("part")
    ).agg(
        count("*").alias("n_messages"),
        count_if(col("role") == CALL).alias("n_calls"),
        count_if(size("faults") > 0).alias("n_faulty"),
        concat(lit('{"messages":['), messages, lit("]}")).alias("json"),
    )


def _call_key(call_id: Column) -> Column:
    """Build a composite join key, as ids are unique only per conversation. The struct makes ``conv_id`` null-safe."""
    return struct("conv_id", call_id.alias("call_id"))


def _build_call_links(keyed_rows: DataFrame) -> DataFrame:
    """Return one row per ``call`` key. Both sides are aggregated before the join, so duplicate ids can't fan out."""
    projected = checkpointed(
        keyed_rows.select("call", "conv_id", "role", "turn", "tool", "depends_on")
    )
    call_rows = projected.where(col("role") == CALL)
    calls = call_rows.groupBy("call").agg(
        count("*").alias("calls"),
        F.min("turn").alias("made"),
        F.min("tool").alias("called"),
    )
    results = (
        projected.where(col("role") == RESULT)
        .groupBy("call")
        .agg(count("*").alias("results"))
    )
    pairs = checkpointed(calls.join(results.hint("shuffle_hash"), "call", "full"))

    nodes = pairs.where("calls > 0").select(
        col("call").alias("node"), col("made").alias("ready")
    )
    edges = checkpointed(
        call_rows.withColumn("needed", explode("depends_on"))
        .select(col("call").alias("node"), _call_key(col("needed")).alias("needs"))
        .join(
            nodes.select(col("node").alias("needs"), lit(True).alias("is_made")),
            "needs",
            "left",
        )
    )
    dangling = edges.where("is_made IS NULL").select(
        col("node").alias("call"), lit(True).alias("dangles")
    )
    levels = compute_dependency_levels(nodes, edges.where("is_made")).withColumnRenamed(
        "node", "call"
    )
    return (
        pairs.join(levels, "call", "left")
        .join(dangling.distinct(), "call", "left")
        .withColumn("ready", when(col("blocked"), col("made")).otherwise(col("ready")))
        .withColumn("depth", when(col("blocked"), 0).otherwise(col("depth")))
    )


def _find_validation_errors() -> Column:
    def to_error_codes(conditions: dict[str, Column]) -> Column:
        return array_compact(
            array(*(when(condition, name) for name, condition in conditions.items()))
        )

    arguments = col("arguments")
    call_errors = to_error_codes(
        {
            "malformed_arguments": arguments.isNull(),
            "unknown_tool": isnull("is_known"),
            "missing_result": isnull("results"),
            "repeated_call": col("calls") > 1,
            "unknown_dependency": col("dangles"),
            "cyclic": col("blocked"),
        }
    )
    schema_errors = when(
        arguments.isNotNull(),
        find_schema_violations(arguments, try_parse_json("parameters")),
    )
    result_errors = to_error_codes(
        {"orphan_result": isnull("calls"), "repeated_result": col("results") > 1}
    )
    return (
        when(col("role") == CALL, concat(call_errors, coalesce(schema_errors, array())))
        .when(col("role") == RESULT, result_errors)
        .otherwise(array())
    )


def _to_canonical_json() -> Column:
    """Serialize a message to JSON. Variants keep object keys sorted; unparseable arguments are kept as ``content``."""
    dependencies = sort_array(array_distinct(array_compact("depends_on")))
    message = struct(
        "arguments",
        "call_id",
        when(isnull("arguments"), col("text")).alias("content"),
        when(size(dependencies) > 0, dependencies).alias("depends_on"),
        "role",
        coalesce("tool", "called").alias("tool"),
    )
    return to_json(message, {"ignoreNullFields": "true"})
