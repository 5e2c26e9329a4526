"""Test chat formatting and check role repair against brute force. Chat turns are synthetic."""

import re
from itertools import product

import pytest

from gaugeflow.llm import queries
from gaugeflow.llm.chat import ChatTemplate, format_conversations
from gaugeflow.llm.role_repair import END, ALLOWED_TRANSITIONS, START, TurnRules
from tests.llm.support import corpus
from tests.support import assert_rows_equal, collect_sorted_rows

TURN_SCHEMA = "conv_id bigint, turn bigint, role string, text string"
BRACKET_TEMPLATE = ChatTemplate("[{role}:", "]", joiner="+", marker="]", defused=")")
VALID_ROLE_SEQUENCE = re.compile(r"(system )?user assistant( (user|tool) assistant)*")


def min_repair_cost(roles, state=START, max_insertions=2):
    """Return the minimum repair cost by brute force (merge costs 3, relabel 5, insert 4)."""
    next_roles = [role for role in ALLOWED_TRANSITIONS[state] if role != END]
    costs = [
        4 + min_repair_cost(roles, role, max_insertions - 1)
        for role in next_roles
        if max_insertions
    ]
    if roles:
        costs += [
            5 * (role != roles[0]) + min_repair_cost(roles[1:], role)
            for role in next_roles
        ]
        if state != START:
            costs.append(
                3 + 5 * (state != roles[0]) + min_repair_cost(roles[1:], state)
            )
    elif END in ALLOWED_TRANSITIONS[state]:
        costs.append(0)
    return min(costs, default=1000)


def test_repair_cost_is_minimal():
    rules = TurnRules()
    for length in (1, 2, 3):
        for roles in product([*rules.roles, None], repeat=length):
            assert sum(edit.cost for edit in rules.repair(roles)) == min_repair_cost(
                roles
            )


def test_formats_each_repair_type_and_edge_case_rows(spark):
    def make_turns(conv_id, *roles):
        return [(conv_id, 10 * n, role, "abcd"[n]) for n, role in enumerate(roles)]

    long_text = "x" * 500_000
    turns = [
        *make_turns(1, "system", " Human", "GPT") * 2,
        *make_turns(2, "user", "user", "assistant"),
        *make_turns(3, "assistant", "user"),
        *make_turns(4, "user", "assistant", "assistant", "assistant"),
        *make_turns(None, None, "narrator"),
        *[
            (5, 0, "assistant", None),
            (5, 0, "user", "]["),
            (5, None, "assistant", long_text),
        ],
    ]
    result = format_conversations(
        corpus(spark, turns, TURN_SCHEMA), template=BRACKET_TEMPLATE
    )
    assert_rows_equal(
        result.select(
            "conv_id", "text", "repair_cost", "n_merged", "n_relabelled", "n_inserted"
        ),
        [
            (1, "[system:a][user:b][assistant:c]", 0, 0, 0, 0),
            (2, "[user:a+b][assistant:c]", 3, 1, 0, 0),
            (3, "[user:][assistant:a][user:b][assistant:]", 8, 0, 0, 2),
            (4, "[user:a][assistant:b][user:c][assistant:d]", 5, 0, 1, 0),
            (None, "[user:a][assistant:b]", 10, 0, 2, 0),
            (5, f"[user:)[][assistant:+{long_text}]", 3, 1, 0, 0),
        ],
    )
    assistant_text_expr = (
        "transform(assistant_spans, s -> substr(text, s.start + 1, s.end - s.start))"
    )
    assert_rows_equal(
        result.filter("conv_id IN (3, 4)").selectExpr(assistant_text_expr),
        [[["a"]], [["b", "d"]]],
    )


@pytest.mark.parametrize(
    "numbers", [range(-50, 150), [7, 8, None]], ids=["numbered", "tied"]
)
def test_segmenting_long_conversation_preserves_repair_cost(spark, chance, numbers):
    roles = ["system", "user", "user", "assistant", "assistant", "tool", None]
    turns = [
        (None, chance.choice(numbers), chance.choice(roles), str(n)) for n in range(150)
    ]
    turns_df = corpus(spark, [*turns, (1, 0, "user", "short")], TURN_SCHEMA)

    def collect_parts(segment_turns):
        result = format_conversations(
            turns_df, template=BRACKET_TEMPLATE, segment_turns=segment_turns
        )
        return sorted(
            collect_sorted_rows(
                result.filter("conv_id IS NULL").select("part", "text", "repair_cost")
            )
        )

    ((_, full_text, total_cost),), (part_indices, texts, costs) = collect_parts(
        1000
    ), zip(*collect_parts(6))
    assert part_indices == tuple(range(len(part_indices))) and sum(costs) == total_cost
    assert max(len(re.findall(r"\d+", text)) for text in texts) <= 12
    assert re.findall(r"\d+", "".join(texts)) == re.findall(r"\d+", full_text)
    assert VALID_ROLE_SEQUENCE.fullmatch(
        re.sub(r"\[(\w+):[\d+]*\]", r"\1 ", "".join(texts)).strip()
    )


def test_empty_input_returns_no_conversations(spark):
    assert (
        collect_sorted_rows(format_conversations(corpus(spark, [], TURN_SCHEMA))) == []
    )


def test_valid_conversations_round_trip(spark, data_dir):
    chats = queries.formatted_chats(spark, data_dir)
    parsed = []
    for conv_id, text, roles in collect_sorted_rows(
        chats.select("conv_id", "text", "roles")
    ):
        turns = re.findall(r"<\|im_start\|>(\w+)\n(.*?)<\|im_end\|>\n", text, re.DOTALL)
        assert (
            VALID_ROLE_SEQUENCE.fullmatch(" ".join(roles))
            and [role for role, _ in turns] == roles
        )
        parsed += [
            (conv_id, turn_index, *turn)
            for turn_index, turn in enumerate(turns)
            if turn[1]
        ]
    assert_rows_equal(queries.read_table(spark, data_dir, "conversations"), parsed)
