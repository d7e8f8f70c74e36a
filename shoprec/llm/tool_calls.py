"""Link, order, validate and serialise tool calls in conversations, using only Spark built-ins.

Turns are rows of (`conv_id`, `turn`, `role`, `text`). A text may hold any number of these blocks:

    <tool_call>{"id": "b", "name": "fetch", "arguments": {...}, "depends_on": ["a"]}</tool_call>
    <tool_result>{"id": "b", "content": ...}</tool_result>

A call depends on the calls listed in `depends_on` and on those its arguments reference as `${id}`.
Tools are rows of (`name`, `parameters`), where `parameters` is a JSON Schema. Canonical JSON has no
whitespace, sorts the keys of every object, and omits null fields outside the payloads.

Conversations are never collected into a single row: calls and results are hash joined on their ids,
and arrays only hold the blocks of one turn. Turns without blocks are not shuffled. Turns that share
a `conv_id` and `turn` number are distinguished by a 64-bit hash.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shoprec.llm import json_schema
from shoprec.llm.expressions import indices, let, collect_matching, sanitize_text
from shoprec.scaling.scratch import materialize, materialize_and_clean_up
from shoprec.scaling.skew import skew_aware_join

OPENING_TAG_PATTERN = "<tool_(call|result)>"
# An unclosed block extends to the end of the text.
BLOCK_PATTERN = rf"(?s){OPENING_TAG_PATTERN}(.*?)(?:</tool_\1>|\z)"
REFERENCE_PATTERN = r"\$\{([\w-]+)"


def link_tool_calls(turns: DataFrame, tools: DataFrame) -> DataFrame:
    """Return one row per call and per result, enriched with fields from the matching block.

    The columns are `message_key`, `conv_id`, `turn`, `position` (in the text), `is_call`,
    `call_id`, `name`, `result_turn`, `result`, `json` (the block in canonical form), `problems` and
    `step`. Sorting a conversation by `step`, a struct of the call's turn, level and position, puts
    every call after its dependencies. A result inherits the step of its call.

    `problems` may contain `malformed` (not a JSON object with an id and unique keys),
    `duplicate_call`, `duplicate_result`, `no_result`, `no_call`, `result_before_call`,
    `unknown_tool`, `cycle` (the call is in or downstream of a cycle, and sorts last in its turn),
    `unknown_dependency:<id>`, `later_dependency:<id>`, and any argument errors reported by
    `json_schema.find_violations`.

    Exact duplicate turns are deduplicated. If blocks share an id, the earliest is linked. A null
    `conv_id` is treated as its own conversation, and a null `turn` sorts first. If tools share a
    name, the lexicographically smallest schema is used, and a null schema accepts any arguments.
    Other columns are ignored.
    """
    blocks = _extract_blocks(_prepare_messages(turns))
    earliest_result = F.min(F.struct("step", "turn", "body")).alias("answer")
    results = materialize(
        blocks.filter("NOT is_call").groupBy("link").agg(earliest_result),
        "tool-answers",
    )
    return skew_aware_join(
        _validate_blocks(blocks, tools), results, "link", "left", blocks
    ).select(
        "message_key",
        "conv_id",
        "turn",
        "position",
        "is_call",
        "call_id",
        "name",
        F.col("answer.turn").alias("result_turn"),
        F.col("answer.body").alias("result"),
        "json",
        "problems",
        "step",
    )


def format_messages(turns: DataFrame, tools: DataFrame) -> DataFrame:
    """Return `conv_id`, `turn`, `role`, `message`, `n_calls`, `n_results` and `problems` per turn.

    `message` is canonical JSON with `content` (the text with its blocks removed; empty if null),
    `role`, and any `tool_calls` and `tool_results` in topological order. `problems` are the same as
    in `link_tool_calls`, each prefixed with its call id. Turns with problems are not filtered out,
    and duplicate turns are preserved.
    """
    messages = _prepare_messages(turns)

    def serialise_blocks() -> DataFrame:
        return _aggregate_by_turn(_validate_blocks(_extract_blocks(messages), tools))

    blocks_by_turn = materialize_and_clean_up(
        turns.sparkSession, serialise_blocks, "tool-turns"
    )
    stripped = messages.filter("has_blocks").withColumn(
        "text", F.regexp_replace("text", BLOCK_PATTERN, "")
    )
    joined = skew_aware_join(stripped, blocks_by_turn, "message_key", "left")
    all_turns = joined.unionByName(
        messages.filter("NOT has_blocks"), allowMissingColumns=True
    )
    message = _json_object(
        content=_to_json(F.col("text")),
        role=_to_json(F.col("role")),
        tool_calls=F.col("tool_calls"),
        tool_results=F.col("tool_results"),
    )
    return all_turns.fillna({"n_calls": 0, "n_results": 0}).select(
        "conv_id",
        "turn",
        "role",
        message.alias("message"),
        "n_calls",
        "n_results",
        F.coalesce("problems", F.array()).alias("problems"),
    )


def _prepare_messages(turns: DataFrame) -> DataFrame:
    df = turns.select("conv_id", "turn", "role", sanitize_text("text").alias("text"))
    key = F.struct("conv_id", "turn", F.xxhash64("role", "text").alias("digest"))
    return df.withColumns(
        {"message_key": key, "has_blocks": F.col("text").rlike(OPENING_TAG_PATTERN)}
    )


def _extract_blocks(messages: DataFrame) -> DataFrame:
    """Extract the distinct call and result blocks, materialized so that they are parsed once."""

    def with_levels(blocks: Column) -> Column:
        return F.zip_with(
            blocks,
            _topological_levels(blocks),
            lambda block, level: block.withField("level", level),
        )

    parsed = F.transform(
        F.regexp_extract_all("text", F.lit(BLOCK_PATTERN), 0), _parse_block
    )
    step = F.struct(
        F.coalesce(F.col("turn").cast("bigint"), F.lit(-(2**63))).alias("turn"),
        F.coalesce("level", F.lit(2**31 - 1)).alias("level"),
        "position",
    )
    fallback_key = F.to_json(F.struct("message_key", "position"))
    blocks = (
        messages.filter("has_blocks")
        .select("message_key", F.inline(let(parsed, with_levels)))
        .distinct()
        .select("*", "message_key.conv_id", "message_key.turn")
        .withColumns(
            {
                "step": step,
                "link": F.coalesce(_call_join_key(F.col("call_id")), fallback_key),
            }
        )
    )
    return materialize(blocks, "tool-blocks")


def _validate_blocks(blocks: DataFrame, tools: DataFrame) -> DataFrame:
    """Add `json` and `problems` to each block, and copy a call's `name` and `step` to its results."""
    is_call = F.col("is_call")
    call_summary = blocks.groupBy("link").agg(
        F.min(F.when(is_call, F.struct("step", "name"))).alias("call"),
        F.min(F.when(~is_call, F.col("step.turn"))).alias("answered_in"),
        F.count_if(is_call).alias("n_calls"),
        F.count_if(~is_call).alias("n_results"),
    )
    call_summary = materialize(call_summary, "tool-directory")
    # Materializing these two gives Spark their sizes, so it can broadcast them when they are small.
    unmet_deps = materialize(
        _find_unmet_dependencies(blocks, call_summary), "unmet-needs"
    )
    schema = F.coalesce(F.min("parameters"), F.lit("{}")).alias("parameters")
    schemas = materialize(tools.groupBy("name").agg(schema), "tools")

    joined = skew_aware_join(
        blocks, call_summary, "link", "left", strategy="shuffle_hash"
    )
    joined = joined.join(unmet_deps, ["message_key", "position"], "left")
    return (
        skew_aware_join(joined, schemas, "name", "left", blocks)
        .withColumn(
            "name", F.when(is_call, F.col("name")).otherwise(F.col("call.name"))
        )
        .withColumns({"json": _canonical_block(), "problems": _block_problems()})
        .withColumn("step", F.coalesce(F.when(~is_call, F.col("call.step")), "step"))
    )


def _aggregate_by_turn(validated: DataFrame) -> DataFrame:
    """Aggregate each turn's calls and results into ordered JSON arrays, with counts and problems."""

    def prefix_problems(block: Column) -> Column:
        return F.transform(
            block["problems"], lambda p: F.concat_ws(" ", block["call_id"], p)
        )

    block = F.struct("step", "position", "is_call", "call_id", "json", "problems")
    calls = F.filter("blocks", lambda block: block["is_call"])["json"]
    results = F.filter("blocks", lambda block: ~block["is_call"])["json"]
    turns = validated.groupBy("message_key").agg(
        F.sort_array(F.collect_list(block)).alias("blocks")
    )
    return turns.select(
        "message_key",
        _json_array(calls).alias("tool_calls"),
        _json_array(results).alias("tool_results"),
        F.size(calls).alias("n_calls"),
        F.size(results).alias("n_results"),
        F.flatten(F.transform("blocks", prefix_problems)).alias("problems"),
    )


def _call_join_key(call_id: Column) -> Column:
    """Build a join key from `conv_id` and the call id, as ids are scoped to a conversation."""
    return F.when(
        call_id.isNotNull(),
        F.to_json(F.array(F.col("conv_id").cast("string"), call_id)),
    )


def _parse_block(block: Column, position: Column) -> Column:
    is_call = block.startswith("<tool_call>")
    payload = F.regexp_extract(block, BLOCK_PATTERN, 2)

    def extract_fields(parsed: Column) -> Column:
        def get_field(name: str, as_type: str = "string") -> Column:
            return F.try_variant_get(parsed, f"$.{name}", as_type)

        # Some logs store the arguments as a JSON-encoded string.
        arguments = F.coalesce(
            F.try_parse_json(get_field("arguments")), get_field("arguments", "variant")
        )
        arguments = F.coalesce(F.to_json(arguments), F.lit("{}"))
        declared_deps = F.array_compact(
            F.coalesce(get_field("depends_on", "array<string>"), F.array())
        )
        deps = F.array_union(
            declared_deps, F.regexp_extract_all(arguments, F.lit(REFERENCE_PATTERN), 1)
        )
        body = F.when(get_field("id").isNull(), _to_json(payload)).when(
            is_call, arguments
        )
        return F.struct(
            position.alias("position"),
            is_call.alias("is_call"),
            get_field("id").alias("call_id"),
            F.when(is_call, get_field("name")).alias("name"),
            body.otherwise(F.to_json(get_field("content", "variant"))).alias("body"),
            F.when(is_call, F.sort_array(deps)).otherwise(F.array()).alias("needs"),
        )

    return let(F.try_parse_json(payload), extract_fields)


def _topological_levels(blocks: Column) -> Column:
    """Compute each block's topological level within its turn, using Kahn's algorithm.

    Each pass assigns a level to the calls with no pending dependencies. Calls from earlier turns
    count as complete. Calls in or downstream of a cycle keep a null level.
    """

    def get_pending_id(block: Column, level: Column) -> Column:
        return F.when(block["is_call"] & level.isNull(), block["call_id"])

    def assign_next_level(levels: Column, depth: Column) -> Column:
        def update_levels(pending_ids: Column) -> Column:
            def resolve_level(block: Column, level: Column) -> Column:
                return F.coalesce(
                    level, F.when(~F.arrays_overlap(block["needs"], pending_ids), depth)
                )

            return F.zip_with(blocks, levels, resolve_level)

        pending_ids = F.array_compact(F.zip_with(blocks, levels, get_pending_id))
        made_progress = F.coalesce(F.array_max(levels), F.lit(-1)) == depth - 1
        return F.when(made_progress, let(pending_ids, update_levels)).otherwise(levels)

    initial_levels = F.array_repeat(F.lit(None).cast("int"), F.size(blocks))
    return F.aggregate(indices(F.size(blocks)), initial_levels, assign_next_level)


def _find_unmet_dependencies(blocks: DataFrame, call_summary: DataFrame) -> DataFrame:
    """Return each call's dependencies that match no call in the same or an earlier turn."""
    deps = blocks.withColumn("id", F.explode("needs")).withColumn(
        "link", _call_join_key(F.col("id"))
    )
    calls = call_summary.select("link", F.col("call.step.turn").alias("called_in"))
    problem_type = F.when(F.isnull("called_in"), "unknown_dependency").otherwise(
        "later_dependency"
    )
    return (
        skew_aware_join(deps, calls, "link", "left", strategy="shuffle_hash")
        .filter("called_in IS NULL OR called_in > step.turn")
        .groupBy("message_key", "position")
        .agg(
            F.sort_array(F.collect_list(F.concat_ws(":", problem_type, "id"))).alias(
                "unmet"
            )
        )
    )


def _block_problems() -> Column:
    is_call = F.col("is_call")
    n_calls = F.col("n_calls")
    n_results = F.col("n_results")
    structural_problems = collect_matching(
        (n_calls > 1, "duplicate_call"),
        (n_results > 1, "duplicate_result"),
        (n_results == 0, "no_result"),
        (n_calls == 0, "no_call"),
        (F.col("answered_in") < F.col("call.step.turn"), "result_before_call"),
        (is_call & F.isnull("parameters"), "unknown_tool"),
        (F.isnull("level"), "cycle"),
    )
    violations = json_schema.find_violations(F.col("body"), F.col("parameters"))
    problems = F.concat(
        structural_problems,
        F.coalesce("unmet", F.array()),
        F.coalesce(violations, F.array()),
    )
    return F.when(F.isnull("call_id"), F.lit(["malformed"])).otherwise(problems)


def _canonical_block() -> Column:
    common_fields = {"id": _to_json(F.col("call_id")), "name": _to_json(F.col("name"))}
    deps = _json_array(F.transform("needs", _to_json))
    return (
        F.when(F.isnull("call_id"), _json_object(unparsed=F.col("body")))
        .when(
            F.col("is_call"),
            _json_object(arguments=F.col("body"), depends_on=deps, **common_fields),
        )
        .otherwise(_json_object(content=F.col("body"), **common_fields))
    )


def _to_json(text: Column) -> Column:
    return F.to_json(text.cast("variant"))


def _json_array(elements: Column) -> Column:
    """Build a JSON array from JSON-encoded elements, or return null if there are none."""
    return F.when(
        F.size(elements) > 0, F.format_string("[%s]", F.array_join(elements, ","))
    )


def _json_object(**members: Column) -> Column:
    """Build a JSON object from JSON-encoded values, sorting by key and omitting nulls."""
    pairs = (F.concat(F.lit(f'"{key}":'), members[key]) for key in sorted(members))
    return F.concat(F.lit("{"), F.concat_ws(",", *pairs), F.lit("}"))
