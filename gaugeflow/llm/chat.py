"""Render conversations with a chat template after applying minimum-cost role repairs.

Conversations are split into segments of bounded size, and nearly all fit in one. For longer ones,
each segment produces a small cost matrix over all pairs of entry and exit states. These matrices
determine the states at segment boundaries, so each segment is repaired and rendered independently.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from itertools import groupby

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gaugeflow.llm.batches import Rows, map_rows, sanitized_text
from gaugeflow.llm.role_repair import END, START, RepairStep, TurnRules
from gaugeflow.operators.sizing import broadcast_if_small
from gaugeflow.sources.scratch import materialize

SEGMENT_TURNS = 4096

# Maps dataset-specific role names to canonical roles.
ROLE_ALIASES = {
    "ai": "assistant",
    "bot": "assistant",
    "developer": "system",
    "function": "tool",
    "gpt": "assistant",
    "human": "user",
    "model": "assistant",
}

KEY = "key struct<conv_id: bigint>"
SEGMENT_SCHEMA = "segment struct<unnumbered boolean, block bigint, turn bigint, rank int, shard bigint>"
RENDERED_SCHEMA = (
    "conv_id bigint, part int, text string, roles array<string>, "
    "assistant_spans array<struct<start: bigint, end: bigint>>, "
    "repair_cost bigint, n_merged int, n_relabelled int, n_inserted int"
)


@dataclass(frozen=True)
class ChatTemplate:
    """Turn delimiters (ChatML by default) and the separator between merged messages.

    ``marker`` is escaped as ``defused`` in message text so that a message cannot inject a turn.
    """

    opening: str = "<|im_start|>{role}\n"
    closing: str = "<|im_end|>\n"
    joiner: str = "\n\n"
    marker: str = "<|im_"
    defused: str = "<| im_"


def format_conversations(
    turns: DataFrame,
    rules: TurnRules | None = None,
    template: ChatTemplate = ChatTemplate(),
    segment_turns: int = SEGMENT_TURNS,
) -> DataFrame:
    """Repair and render the conversations in ``turns`` (``conv_id``, ``turn``, ``role``, ``text``).

    The output contains the rendered ``text``, the turn ``roles``, the ``assistant_spans`` to train
    on (in code points), and the repair cost and counts. Conversations longer than ``segment_turns``
    rows are split across output rows; concatenate their texts in ``part`` order to reassemble them.

    Input rows are deduplicated. Messages with the same ``turn`` are ordered by role and then by
    content hash, and null turns sort last. Null text is treated as empty, null or unknown roles are
    relabelled, and rows with a null ``conv_id`` form one conversation. Text is never truncated.
    Empty input produces no rows, and extra columns are ignored.
    """
    rules = rules or TurnRules()
    messages = _prepare_messages(turns, rules)
    oversized_counts = (
        messages.groupBy("key").count().filter(F.col("count") > segment_turns)
    )
    oversized_keys = broadcast_if_small(materialize(oversized_counts.select("key")))

    unsplit = _collect_sorted_messages(
        messages.join(oversized_keys, "key", "left_anti"), "key"
    )
    segments = unsplit.withColumns(
        {"part": F.lit(0), "entry": F.lit(START), "exit": F.lit(END)}
    )
    if not oversized_keys.isEmpty():
        segmented = _assign_segments(
            messages.join(oversized_keys, "key", "left_semi"), segment_turns
        )
        parts = materialize(_collect_sorted_messages(segmented, "key", "segment"))
        parts_with_states = parts.join(
            _compute_boundary_states(parts, rules), ["key", "segment"]
        )
        segments = segments.unionByName(parts_with_states.drop("segment"))

    def repair_and_render(rows: Rows) -> Rows:
        for conv_id, part, entry, exit, roles, texts in rows:
            yield conv_id, part, *render(
                rules.repair(roles, entry, exit), texts, entry, template
            )

    columns = ["key.conv_id", "part", "entry", "exit", "messages.role", "messages.text"]
    return map_rows(segments.select(*columns), repair_and_render, RENDERED_SCHEMA)


def render(
    steps: Sequence[RepairStep],
    texts: Sequence[str],
    state: str,
    template: ChatTemplate,
) -> tuple:
    """Render a segment by applying the repair steps, starting from ``state``.

    Return the ``RENDERED_SCHEMA`` fields from ``text`` onward.
    """
    parts, roles, spans, offset = [], [], [], 0
    for step, text in zip(steps, [*texts, ""]):
        prefix = template.joiner if step.merged else ""
        for role in () if step.merged else (*step.inserted, step.state):
            prefix += "" if state == START else template.closing
            if role != END:
                prefix += template.opening.format(role=role)
                roles.append(role)
            state = role
        text = text.replace(template.marker, template.defused)
        parts += [prefix, text]
        offset += len(prefix) + len(text)
        if text and state == "assistant":
            spans.append((offset - len(text), offset))
    repair_stats = zip(
        *((s.cost, s.merged, s.relabelled, len(s.inserted)) for s in steps)
    )
    return "".join(parts), roles, spans, *map(sum, repair_stats)


def _prepare_messages(turns: DataFrame, rules: TurnRules) -> DataFrame:
    """Build the conversation ``key`` and a ``message`` struct that sorts in conversation order."""
    normalized_role = F.lower(F.trim(F.col("role").cast("string")))
    role_map = {**ROLE_ALIASES, **{role: role for role in rules.roles}}
    role = F.map_from_arrays(F.lit(list(role_map)), F.lit(list(role_map.values())))[
        normalized_role
    ]
    message = F.struct(
        F.col("turn").isNull().alias("unnumbered"),
        F.col("turn").cast("long").alias("turn"),
        F.array_position(F.lit(rules.roles), role).cast("int").alias("rank"),
        F.xxhash64("text").alias("hash"),
        role.alias("role"),
        sanitized_text(),
    )
    key = F.struct(F.col("conv_id").cast("long").alias("conv_id"))
    return turns.select(key.alias("key"), message.alias("message"))


def _collect_sorted_messages(messages: DataFrame, *keys: str) -> DataFrame:
    return messages.groupBy(*keys).agg(
        F.sort_array(F.collect_set("message")).alias("messages")
    )


def _assign_segments(messages: DataFrame, segment_turns: int) -> DataFrame:
    """Add a ``segment`` column that groups messages into blocks of turn numbers.

    Blocks skewed by duplicate turn numbers are further sharded by hash range.
    """
    flattened = messages.distinct().select("key", "message", "message.*")
    block = F.expr(f"turn div {segment_turns}").alias("block")
    with_block = flattened.withColumn("within", F.struct("key", block))
    num_shards = F.ceil(F.count("*") / segment_turns).alias("shards")
    skewed_blocks = materialize(
        with_block.groupBy("within").agg(num_shards).filter("shards > 2")
    )
    shard = F.floor(F.col("hash") / 2.0**64 * F.col("shards"))
    subkeys = (
        F.when(F.col("shards").isNotNull(), F.col(c)).alias(c) for c in ("turn", "rank")
    )
    segment = F.struct("unnumbered", block, *subkeys, shard.alias("shard"))
    with_shard_counts = with_block.join(
        broadcast_if_small(skewed_blocks), "within", "left"
    )
    return with_shard_counts.select("key", "message", segment.alias("segment"))


def _compute_boundary_states(segments: DataFrame, rules: TurnRules) -> DataFrame:
    """Compute each segment's ``part`` index and minimum-cost ``entry`` and ``exit`` states."""

    def compute_costs(rows: Rows) -> Rows:
        return (
            (key, segment, rules.passage_costs(roles)) for key, segment, roles in rows
        )

    def resolve_states(rows: Rows) -> Rows:
        for key, conversation_rows in groupby(rows, key=lambda row: row[0]):
            _, segment_ids, cost_matrices = zip(*conversation_rows)
            states = rules.states_between(cost_matrices)
            yield from (
                (key, segment, i, *states[i : i + 2])
                for i, segment in enumerate(segment_ids)
            )

    roles = segments.select("key", "segment", "messages.role")
    costs = map_rows(
        roles, compute_costs, f"{KEY}, {SEGMENT_SCHEMA}, costs array<array<double>>"
    )
    sorted_costs = costs.repartition("key").sortWithinPartitions("key", "segment")
    return map_rows(
        sorted_costs,
        resolve_states,
        f"{KEY}, {SEGMENT_SCHEMA}, part int, entry string, exit string",
    )
