"""Convert chat logs with tool use to canonical JSON, linking each result to its call.

Turns have `conv_id`, `turn`, `role` and `text`, from which `tool_blocks` parses calls and results.
Results may arrive late or out of order, and are hash-joined to their calls on conversation and id.
Calls within a turn are sorted topologically, and references to other turns must point backwards,
so turn order is a topological order of all calls.

A single shuffle groups turns by conversation and is reused for the join, the ordering and the
transcript. A conversation too large for one row is first split into parts; links between parts
are resolved with a distributed join, so no task ever needs the whole conversation.
"""

from __future__ import annotations

from collections.abc import Mapping
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    array_join,
    arrays_zip,
    col,
    collect_list,
    collect_set,
    concat,
    flatten,
    inline,
    lit,
    min_by,
    octet_length,
    size,
    sort_array,
    struct,
    transform,
    when,
)

from curbcast.llm.batches import extend_schema, map_slices
from curbcast.llm.frames import (
    fingerprint,
    join_aggregates,
    materialize,
    sanitized_text,
)
from curbcast.llm.json_values import (
    to_canonical_json,
    join_json_array,
    join_json_object,
)
from curbcast.llm.tool_blocks import ToolSchemas, ParsedTurn, parse_turn
from curbcast.operators.ranking import with_running_totals

PART_BYTES = 4 << 20
# Added to each turn's text size. This also caps the number of empty turns in a part.
TURN_OVERHEAD_BYTES = 1 << 10

_MENTIONS_SCHEMA = (
    "mentions array<struct<kind: string, nth: int, id: string, result: string>>"
)
_LINKED_SCHEMA = """linked array<struct<message: string, n_calls: long, n_linked: long,
    problems: array<string>>>"""


class _CallLink(NamedTuple):
    """The positions of an id's first call and its result, as (turn rank, index within turn)."""

    called: tuple[int, int]
    answered: tuple[int, ...] = ()
    result: str | None = None


def link_tool_calls(
    turns_df: DataFrame, tools: ToolSchemas, part_bytes: int = PART_BYTES
) -> DataFrame:
    """Return each distinct turn with its canonical `message`, `n_calls`, `n_linked` and `problems`.

    `tools` maps each tool to the JSON Schema of its arguments. A message is an object with
    `content`, `role` and optional `tool_calls`, each with `arguments`, `id`, `name`, `problems` and
    `result`. The message is null for a tool turn that is empty once its results are linked.

    A call's problem codes are `unknown_tool`, `invalid:<path>:<keyword>`, `cycle` (in or downstream
    of one), `unresolved:<id>`, `duplicate_id` and `no_result`. If calls or results share an id, the
    earliest is used, ignoring results that precede their call. Other results stay in their turn as
    `unlinked_results`. Blocks that aren't JSON objects with a string id stay in the content. A
    turn's `problems` lists those of its calls, plus any `unlinked_result` or `malformed_block`.

    Rows are deduplicated on all four columns, and null text is treated as empty. A null role stays
    null, a null conv_id forms its own conversation, and a null turn sorts first. Ties on turn
    number are broken by role and then by `key`, a hash of the text. `part_bytes` limits how much
    data is processed at once and does not affect the output.
    """
    linked_df = _build_linked_parts(turns_df, tools, part_bytes)
    linked_df = linked_df.select(
        "conversation.conv_id", inline(arrays_zip("heads", "linked"))
    )
    return linked_df.select("conv_id", "heads.*", "linked.*")


def build_transcripts(
    turns_df: DataFrame, tools: ToolSchemas, part_bytes: int = PART_BYTES
) -> DataFrame:
    """Combine `link_tool_calls` messages into a canonical JSON `transcript` per conversation.

    To bound row size, zero-based `part` n holds the turns that start in the n-th range of
    `part_bytes` bytes. Turns are never split, so an oversized turn leaves gaps in the part numbers.
    """

    def sum_counts(counts: Column | str) -> Column:
        return aggregate(counts, lit(0).cast("long"), lambda acc, count: acc + count)

    messages = array_compact("linked.message")
    transcript = concat(lit('{"messages":['), array_join(messages, ","), lit("]}"))
    return _build_linked_parts(turns_df, tools, part_bytes).select(
        "conversation.conv_id",
        "part",
        size(messages).cast("long").alias("n_messages"),
        sum_counts("linked.n_calls").alias("n_calls"),
        sum_counts("linked.n_linked").alias("n_linked"),
        size(flatten("linked.problems")).cast("long").alias("n_problems"),
        transcript.alias("transcript"),
    )


def _build_linked_parts(
    turns_df: DataFrame, tools: ToolSchemas, part_bytes: int
) -> DataFrame:
    """Return each part with turn-ordered arrays of metadata (`heads`) and messages (`linked`)."""
    if part_bytes < 1:
        raise ValueError("A part must hold at least one byte")
    # Wrap the id in a struct to make joins and grouping null-safe.
    conversation_key = struct("conv_id").alias("conversation")
    normalized_df = turns_df.select(
        conversation_key, "turn", col("role").cast("string"), sanitized_text()
    )
    sizes_df = normalized_df.groupBy("conversation").agg(
        F.sum(_estimate_turn_bytes()).alias("size")
    )
    oversized_df = materialize(
        sizes_df.filter(col("size") > part_bytes).select("conversation")
    )
    unsplit_df = (
        normalized_df.join(oversized_df, "conversation", "anti")
        .groupBy("conversation")
        .agg(collect_set(struct("turn", "role", "text")).alias("turns"))
        .selectExpr("*", "0L AS part", "1L AS first_rank")
    )
    split_df = _split_into_parts(
        normalized_df.join(oversized_df, "conversation", "semi"), tools, part_bytes
    )
    keyed_turns = transform(
        "turns",
        lambda t: struct(t.turn, t.role, fingerprint(t.text).alias("key"), t.text),
    )
    parts_df = unsplit_df.unionByName(split_df, allowMissingColumns=True)
    parts_df = parts_df.withColumn("turns", sort_array(keyed_turns))
    turn_metadata = transform("turns", lambda t: struct(t.turn, t.key, t.role)).alias(
        "heads"
    )
    part_size = aggregate(
        "turns.text",
        lit(0).cast("long"),
        lambda acc, text: acc + _estimate_turn_bytes(text),
    )
    parts_df = parts_df.select("*", turn_metadata, part_size.alias("size"))
    passthrough_cols = ["conversation", "part", "heads"]

    def link_batch(batch: pa.RecordBatch) -> list:
        parts = batch.select(["turns", "first_rank", "links"]).to_pylist()
        return [
            *batch.select(passthrough_cols).columns,
            [_link_part(tools, **part) for part in parts],
        ]

    return map_slices(
        parts_df,
        link_batch,
        extend_schema(parts_df.select(passthrough_cols), _LINKED_SCHEMA),
        sized_by="size",
    )


def _estimate_turn_bytes(text: Column | str = "text") -> Column:
    return octet_length(text).cast("long") + TURN_OVERHEAD_BYTES


def _split_into_parts(
    turns_df: DataFrame, tools: ToolSchemas, part_bytes: int
) -> DataFrame:
    """Split conversations into parts with `turns`, `first_rank` and `links` for mentioned ids."""
    keyed_df = turns_df.distinct().withColumn("key", fingerprint("text"))
    sort_cols = [col("turn"), col("role"), col("key")]
    increments = {"end": _estimate_turn_bytes(), "rank": lit(1)}
    ranked_df = with_running_totals(
        keyed_df, sort_cols, increments, within=["conversation"]
    )
    ranked_df = ranked_df.withColumn("start", col("end") - _estimate_turn_bytes())
    ranked_df = materialize(
        ranked_df.selectExpr(
            *turns_df.columns, "rank", f"start div {part_bytes} AS part"
        )
    )
    parts_df = ranked_df.groupBy("conversation", "part").agg(
        collect_list(struct("turn", "role", "text")).alias("turns"),
        F.min("rank").alias("first_rank"),
    )
    return parts_df.join(
        _join_links_by_part(_extract_mentions(ranked_df, tools)),
        ["conversation", "part"],
        "left",
    )


def _extract_mentions(ranked_df: DataFrame, tools: ToolSchemas) -> DataFrame:
    """Return one row per call, result or dependency, with its `id` and position (`place`)."""

    def list_mentions(turn: ParsedTurn) -> list[tuple]:
        return [
            *(("call", index, call.id, None) for index, call in enumerate(turn.calls)),
            *(("result", index, *result) for index, result in enumerate(turn.results)),
            *(
                ("need", 0, dep_id, None)
                for call in turn.calls
                for dep_id in call.needs
            ),
        ]

    def parse_batch(batch: pa.RecordBatch) -> list:
        turns = zip(batch["role"].to_pylist(), batch["text"].to_pylist())
        mentions = [
            list_mentions(parse_turn(role, text, tools)) for role, text in turns
        ]
        return [*batch.drop_columns("text").columns, mentions]

    mentions_df = map_slices(
        ranked_df, parse_batch, extend_schema(ranked_df.drop("text"), _MENTIONS_SCHEMA)
    )
    mentions_df = mentions_df.select("conversation", "part", "rank", inline("mentions"))
    return materialize(
        mentions_df.withColumn("place", array("rank", "nth")).drop("rank", "nth")
    )


def _join_links_by_part(mentions_df: DataFrame) -> DataFrame:
    """Join calls to results across parts, attaching result content only to the call's part."""
    join_key = "link"
    mentions_df = mentions_df.withColumn(join_key, struct("conversation", "id"))
    calls = mentions_df.filter("kind = 'call'").groupBy(join_key)
    calls = calls.agg(F.min("place").alias("called"), F.min("part").alias("home"))
    results_df = (
        join_aggregates(mentions_df.filter("kind = 'result'"), calls, join_key)
        .filter("place > called")
        .groupBy(join_key)
        .agg(
            F.min("place").alias("answered"), min_by("result", "place").alias("result")
        )
    )
    links_df = calls.join(results_df.hint("shuffle_hash"), join_key, "left")
    result = when(col("part") == col("home"), col("result")).alias("result")
    return (
        join_aggregates(
            mentions_df.select(join_key, "part").distinct(), links_df, join_key
        )
        .groupBy("link.conversation", "part")
        .agg(
            collect_list(struct("link.id", "called", "answered", result)).alias("links")
        )
    )


def _link_part(
    tools: ToolSchemas, turns: list[dict], first_rank: int, links: list[dict] | None
) -> list[tuple]:
    """Hash-join a part's results to its calls, starting from `links`, and build its messages."""
    parsed_turns = [parse_turn(turn["role"], turn["text"], tools) for turn in turns]
    links_by_id = {
        link["id"]: _CallLink(
            tuple(link["called"]), tuple(link["answered"] or ()), link["result"]
        )
        for link in links or ()
    }
    for rank, turn in enumerate(parsed_turns, first_rank):
        for index, call in enumerate(turn.calls):
            links_by_id.setdefault(call.id, _CallLink((rank, index)))
        for index, (call_id, content) in enumerate(turn.results):
            link = links_by_id.get(call_id)
            if link and not link.answered and link.called < (rank, index):
                links_by_id[call_id] = _CallLink(link.called, (rank, index), content)
    return [
        _build_message(turn, rank, links_by_id)
        for rank, turn in enumerate(parsed_turns, first_rank)
    ]


def _build_message(
    turn: ParsedTurn, rank: int, links_by_id: Mapping[str, _CallLink]
) -> tuple:
    """Build a turn's (message, n_calls, n_linked, problems) tuple, matching _LINKED_SCHEMA."""
    calls, n_linked, problems = [], 0, []
    for index, call in enumerate(turn.calls):
        link, result = links_by_id[call.id], "null"
        unresolved_ids = (
            dep_id
            for dep_id in call.needs
            if dep_id not in links_by_id or links_by_id[dep_id].called[0] > rank
        )
        call_problems = [
            *call.problems,
            *(f"unresolved:{dep_id}" for dep_id in unresolved_ids),
        ]
        if link.called != (rank, index):
            call_problems.append("duplicate_id")
        elif not link.answered:
            call_problems.append("no_result")
        else:
            result, n_linked = link.result, n_linked + 1
        problems += call_problems
        call_fields = {
            "arguments": call.arguments,
            "id": to_canonical_json(call.id),
            "name": call.name,
        }
        calls.append(
            join_json_object(
                call_fields
                | {"problems": to_canonical_json(call_problems), "result": result}
            )
        )
    unlinked_results = [
        join_json_object({"content": content, "id": to_canonical_json(call_id)})
        for index, (call_id, content) in enumerate(turn.results)
        if call_id not in links_by_id or links_by_id[call_id].answered != (rank, index)
    ]

    message_fields = {
        "content": to_canonical_json(turn.content),
        "role": to_canonical_json(turn.role),
    }
    if calls:
        message_fields["tool_calls"] = join_json_array(calls)
    if unlinked_results:
        message_fields["unlinked_results"] = join_json_array(unlinked_results)
        problems.append("unlinked_result")
    if turn.malformed:
        problems.append("malformed_block")
    omit_message = turn.results and not unlinked_results and not turn.content
    return (
        None if omit_message else join_json_object(message_fields),
        len(calls),
        n_linked,
        problems,
    )
