"""Tests for chat formatting. All conversations are synthetic."""

import hashlib

import pytest
from hypothesis import given
from hypothesis import strategies as st

from assayer.llm.chat import ChatTemplate, format_conversations
from assayer.llm.queries import chat_digests
from assayer.runtime import literal_table
from tests.llm.corpora import collect_by_id, make_random_text, add_conflicting_columns

TAG_TEMPLATE = ChatTemplate(
    "<|start|>", "\n", "<|end|>", controls=("<|start|>", "<|end|>"), escape="~"
)
TEXT_FRAGMENTS = [*r"# ### \ 1 2 </turn> </tu rn> ~ <|end|> <| é".split(), "\n", ": "]
edge_case_text = st.lists(st.sampled_from(TEXT_FRAGMENTS)).map("".join)


def turns(spark, rows):
    schema = "conv_id bigint, turn bigint, role string, text string"
    return add_conflicting_columns(literal_table(spark, rows, schema))


def digest(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


@given(
    st.sampled_from([ChatTemplate(), TAG_TEMPLATE]),
    st.lists(st.tuples(edge_case_text, edge_case_text)),
)
def test_escaping_prevents_turn_injection_via_text_or_role(template, messages):
    formatted = "".join(
        segment for turn in messages for segment, _ in template.segments(*turn)
    )
    assert list(template.parse(formatted)) == messages
    assert all(
        formatted.count(control) == len(messages) for control in template.controls
    )


@pytest.mark.parametrize(
    "fault", [{"closing": "\n"}, {"separator": "x"}, {"controls": ("1",)}]
)
def test_rejects_unparseable_template(fault):
    with pytest.raises(ValueError):
        ChatTemplate(**fault)


def test_loss_mask_covers_only_assistant_text(spark):
    rows = [(1, 1, "assistant", "é ###"), (1, 0, "user", "Hi")]
    parts = sorted(
        format_conversations(turns(spark, rows)).collect(), key=lambda row: row.part
    )
    formatted = "".join(part.formatted for part in parts)
    assert formatted == "### user: Hi</turn>\n### assistant: é \\1</turn>\n"
    assert [
        p.formatted[s.start : s.end] for p in parts for s in p.segments if s.loss
    ] == ["é \\1"]


def test_turn_order_is_validated_across_parts_and_tasks(spark, either_size):
    def make_conversation(conv_id: int, roles: list) -> list:
        return [(conv_id, n, role, f"text {n}") for n, role in enumerate(roles)]

    exchange = ["user", "assistant"]
    roles_by_conv_id = {
        1: ["system", *exchange * 1000],
        2: [*exchange * 300, "assistant", *exchange * 300],
        3: [*exchange, "tool", "assistant"],
        4: ["user"],
        5: ["assistant"],
        6: [*exchange, "system"],
    }
    rows = [
        turn
        for conv_id, roles in roles_by_conv_id.items()
        for turn in make_conversation(conv_id, roles)
    ]
    results = collect_by_id(chat_digests(turns(spark, rows), part_turns=7), "conv_id")
    expected_statuses = [
        "complete",
        "invalid",
        "complete",
        "unfinished",
        "invalid",
        "invalid",
    ]
    assert [
        results[conv_id].status for conv_id in roles_by_conv_id
    ] == expected_statuses
    for conv_id, roles in roles_by_conv_id.items():
        transcript = "".join(f"{role}\ntext {n}\n" for n, role in enumerate(roles))
        loss_text = "".join(
            f"text {n}" for n, role in enumerate(roles) if role == "assistant"
        )
        assert results[conv_id][1:5] == (
            len(roles),
            digest(transcript),
            len(loss_text),
            digest(loss_text),
        )


def test_only_long_conversations_are_split_across_tasks(spark, as_if_huge):
    turn_counts = {None: 400, 1: 5, **dict.fromkeys(range(2, 200), 4)}
    roles = ("user", "assistant")
    rows = [
        (conv_id, n, roles[n % 2], f"text {n}")
        for conv_id in turn_counts
        for n in range(turn_counts[conv_id])
    ]
    parts = format_conversations(turns(spark, rows), part_turns=4).collect()
    short_conv_parts = [part[:5] for part in parts if part.conv_id not in (None, 1)]
    assert sorted(short_conv_parts) == [
        (conv_id, 0, 1, "complete", 4) for conv_id in range(2, 200)
    ]
    assert {part.status for part in parts if part.conv_id == 1} == {"unfinished"}
    hot_key_parts = [part for part in parts if part.conv_id is None]
    assert {(part.n_parts, part.status) for part in hot_key_parts} == {
        (len(hot_key_parts), "complete")
    }
    assert sum(part.n_turns for part in hot_key_parts) == 400
    assert len({part.part >> 32 for part in hot_key_parts}) > 4


def test_edge_case_rows(spark):
    long_text = make_random_text(200_000, 1)
    rows = [
        *[(1, None, "assistant", "last"), (1, 0, None, None)],
        *[(1, 1, "user", "b"), (1, 1, "user", "a")],
        *[(2, 0, "user", "x"), (2, 0, "user", "x")],
        *[(None, 0, "user", ""), (None, 1, "assistant", long_text)],
    ]
    results = collect_by_id(chat_digests(turns(spark, rows)), "conv_id")
    assert results[1].turns_sha256 == digest("\n\nuser\na\nuser\nb\nassistant\nlast\n")
    assert (results[2].n_turns, results[2].loss_sha256, results[2].status) == (
        2,
        digest(""),
        "invalid",
    )
    assert (results[None].loss_sha256, results[None].status) == (
        digest(long_text),
        "complete",
    )


def test_empty_input_returns_no_rows(spark):
    assert chat_digests(turns(spark, [])).count() == 0
