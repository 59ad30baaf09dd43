"""Parse a chat turn's tool calls and results, validating the calls and sorting them by dependency.

    assistant:  <tool_call>{"id": "a", "name": "search", "arguments": {"query": "x"}}</tool_call>
    tool:       <tool_result>{"id": "a", "content": ...}</tool_result>

An argument `{"$ref": "a"}` references the result of call a.
"""

from __future__ import annotations

import heapq
from collections import defaultdict
from collections.abc import Iterator, Mapping, Sequence
from typing import Any, NamedTuple

from curbcast.llm import json_values
from curbcast.llm.json_values import to_canonical_json, escape_surrogates

ToolSchemas = Mapping[str, Mapping[str, Any]]


class ToolCall(NamedTuple):
    """A tool call, with its name and arguments as canonical JSON and the ids it depends on."""

    id: str
    name: str
    arguments: str
    needs: list[str]
    problems: list[str]


class Result(NamedTuple):
    """A tool result, with its content as canonical JSON."""

    id: str
    content: str


class ParsedTurn(NamedTuple):
    """A turn's extracted calls and results, remaining text, and count of `malformed` blocks."""

    role: str | None
    content: str
    malformed: int
    calls: list[ToolCall]
    results: list[Result]


def parse_turn(role: str | None, text: str, tools: ToolSchemas) -> ParsedTurn:
    """Parse calls from assistant turns and results from tool turns; leave other roles as text."""
    num_malformed, calls, results = 0, [], []
    if role == "tool":
        text, blocks, num_malformed = _extract_blocks(text, "tool_result")
        results = [
            Result(
                escape_surrogates(block["id"]), to_canonical_json(block.get("content"))
            )
            for block in blocks
        ]
    elif role == "assistant":
        text, blocks, num_malformed = _extract_blocks(text, "tool_call")
        calls = [_validate_call(block, tools) for block in blocks]
        order = topological_sort(
            [call.id for call in calls], [call.needs for call in calls]
        )
        blocked_by_cycle = sorted(set(range(len(calls))) - set(order))
        for index in blocked_by_cycle:
            calls[index].problems.append("cycle")
        calls = [calls[index] for index in order + blocked_by_cycle]
    return ParsedTurn(role, text, num_malformed, calls, results)


def topological_sort(
    ids: Sequence[str], dependencies: Sequence[Sequence[str]]
) -> list[int]:
    """Return call indices in dependency order, breaking ties by input order.

    Unknown dependency ids are ignored. Calls in or downstream of a cycle are omitted.
    """
    first_index = {call_id: index for index, call_id in reversed(list(enumerate(ids)))}
    pending_deps = [
        {first_index[call_id] for call_id in dep_ids if call_id in first_index}
        for dep_ids in dependencies
    ]
    dependents = defaultdict(list)
    for index, deps in enumerate(pending_deps):
        for dep in deps:
            dependents[dep].append(index)
    ready = [index for index, deps in enumerate(pending_deps) if not deps]
    order = []
    while ready:
        order.append(heapq.heappop(ready))
        for index in dependents[order[-1]]:
            pending_deps[index].remove(order[-1])
            if not pending_deps[index]:
                heapq.heappush(ready, index)
    return order


def _extract_blocks(text: str, tag: str) -> tuple[str, list[dict], int]:
    """Return the text without its well-formed blocks, the parsed blocks and the malformed count."""
    prefix, *segments = text.split(f"<{tag}>")
    text_parts, blocks = [prefix], []
    for segment in segments:
        body, closing_tag, suffix = segment.rpartition(f"</{tag}>")
        try:
            block = json_values.parse(body)
        except ValueError:
            block = None
        if closing_tag and isinstance(block, dict) and isinstance(block.get("id"), str):
            blocks.append(block)
            text_parts.append(suffix)
        else:
            text_parts.append(f"<{tag}>{segment}")
    return (
        "".join(text_parts).strip() if blocks else text,
        blocks,
        len(segments) - len(blocks),
    )


def _iter_references(value: Any) -> Iterator[str]:
    if json_values.is_reference(value):
        yield escape_surrogates(value["$ref"])
    for child in json_values.get_children(value):
        yield from _iter_references(child)


def _validate_call(block: dict, tools: ToolSchemas) -> ToolCall:
    name = block.get("name")
    arguments = block.get("arguments", {})
    problems = ["unknown_tool"]
    if isinstance(name, str) and name in tools:
        violations = json_values.iter_schema_violations(arguments, tools[name])
        problems = [
            escape_surrogates(f"invalid:{violation}") for violation in violations
        ]
    dependencies = sorted(set(_iter_references(arguments)))
    return ToolCall(
        escape_surrogates(block["id"]),
        to_canonical_json(name),
        to_canonical_json(arguments),
        dependencies,
        problems,
    )
