"""Tests for conversation repair against an exhaustive edit search, using synthetic data."""

import hashlib
import heapq
import itertools
import random
import re
from collections import defaultdict

import pytest

from assayer.llm import repair
from assayer.llm.dawg import END, START, TO_AUDIT, EditCosts, SuffixPlanner
from assayer.llm.queries import repair_digests
from assayer.runtime import literal_table
from tests.helpers import collect_sorted_tuples
from tests.llm.corpora import sort_rows, add_conflicting_columns

ROLES = {"s": "system", "u": "user", "a": "assistant", "o": "tool"}
EMPTY_DIGEST = (0, 0, 0, 0, 0, 0, "", hashlib.sha256().hexdigest())


def find_violations(rows: list[tuple[str, str]]) -> list[str | None]:
    def get_violation(idx: int) -> str | None:
        non_whitespace = re.findall(r"[^\x20\x09-\x0D]", rows[idx][1])
        if not non_whitespace or rows[idx] in rows[:idx]:
            return "duplicate" if non_whitespace else "blank"
        return None if non_whitespace[-1] in ".!?" else "truncated"

    return [get_violation(idx) for idx in range(len(rows))]


def find_min_cost_repair(rows: list[tuple[str, str]]) -> tuple[int, str, tuple]:
    """Search edit sequences by cost, then audit string, and return the first valid repair."""
    violations = find_violations(rows)
    queue = [(0, "", 0, ())]
    visited = set()
    while True:
        cost, audit, idx, repaired = heapq.heappop(queue)
        initials = "".join(role[:1] or "?" for role, _ in repaired)
        if idx == len(rows) and re.fullmatch("(s?(ua)+)?", initials):
            return cost, audit, repaired
        if (
            not re.fullmatch("s?(ua)*u?", initials)
            or (idx, initials, len(audit)) in visited
        ):
            continue
        visited.add((idx, initials, len(audit)))
        edits = [(3, "I", 0, [(role, "")]) for role in ("user", "assistant")]
        if idx < len(rows):
            edits.append((4, "D", 1, []))
            if violations[idx] in (None, "truncated"):
                penalty = 3 * bool(violations[idx])
                edits.append((penalty, "K", 1, [rows[idx]]))
                edits += [
                    (3 + penalty, "R", 1, [(r, rows[idx][1])])
                    for r in ("user", "assistant")
                ]
        for edit_cost, op, consumed, emitted in edits:
            heapq.heappush(
                queue,
                (cost + edit_cost, audit + op, idx + consumed, (*repaired, *emitted)),
            )


def expected_digests(turns: list[tuple]) -> list[tuple]:
    turns_by_conv, results = defaultdict(list), []
    for conv_id, turn, role, text in turns:
        turns_by_conv[conv_id].append((turn, role or "", text or ""))
    for conv_id, conv_turns in turns_by_conv.items():
        rows, turn_numbers = [row[1:] for row in sort_rows(conv_turns)], {
            row[0] for row in conv_turns
        } - {None}
        gaps = (
            max(turn_numbers) - min(turn_numbers) + 1 - len(turn_numbers)
            if turn_numbers
            else 0
        )
        transitions = [
            first[0][:1] + second[0][:1] for first, second in itertools.pairwise(rows)
        ]
        num_illegal = sum(
            transition not in ("su", "ua", "au") for transition in transitions
        )
        cost, audit, repaired = find_min_cost_repair(rows)
        digest = hashlib.sha256("\n".join(map(":".join, repaired)).encode()).hexdigest()
        violation_counts = map(find_violations(rows).count, repair.FAULTS)
        results.append(
            (conv_id, gaps, *violation_counts, num_illegal, cost, audit, digest)
        )
    return sort_rows(results)


def conversations(spark, turns):
    schema = "conv_id bigint, turn int, role string, text string"
    df = add_conflicting_columns(literal_table(spark, turns, schema))
    return df.selectExpr("*", "1 as part", "2 as rows", "3 as seen", "4 as cost")


def test_planner_is_optimal_and_reuses_nodes_for_all_short_signatures():
    signatures = [
        "".join(s) for n in range(5) for s in itertools.product("suaoSUAx", repeat=n)
    ]
    planner = SuffixPlanner(EditCosts())
    for reversed_signature in sorted(signatures):
        rows = [
            (
                ROLES.get(symbol.lower(), "user"),
                f"{i}{'.' * symbol.islower()}" * (symbol != "x"),
            )
            for i, symbol in enumerate(reversed(reversed_signature))
        ]
        plan = planner.plans(END + reversed_signature)[START]
        assert (
            plan.cost,
            "".join(plan.edits()).translate(TO_AUDIT),
        ) == find_min_cost_repair(rows)[:2]
    assert planner.nodes_built == len(signatures)


@pytest.mark.parametrize("part_rows", [512, 3])
def test_edge_case_repairs_are_independent_of_part_size(spark, request, part_rows):
    if part_rows == 3:
        request.getfixturevalue("as_if_huge")
    rng = random.Random(0)
    roles = ["user", "assistant"] * 4 + ["system", "tool", "User", "agent", "", None]
    texts = [
        None,
        "",
        " \t\v\n",
        "\xa0",
        "cut",
        "é?\r\n",
        "a. ",
        *(f"{n}." for n in range(12)),
    ]
    turns = [
        (
            conv_id,
            rng.choice([None, *range(-2, 12)]),
            rng.choice(roles),
            rng.choice(texts),
        )
        for conv_id in [None, *range(150)]
        for _ in range(rng.randint(1, 11))
    ]
    turns += [
        *turns[:9],
        (200, 0, "user", "long " * 500_000 + "!"),
        (200, 5, "system", "Bye."),
    ]
    expected_ids_df = literal_table(spark, [(0,), (300,), (300,)], "conv_id int")
    result_df = repair_digests(
        conversations(spark, turns),
        expected_ids_df,
        part_bytes=part_rows * repair.ROW_BYTES,
    )
    assert collect_sorted_tuples(result_df) == [
        *expected_digests(turns),
        (300, *EMPTY_DIGEST),
    ]


def test_large_conversation_is_split_across_rows(spark):
    turns_df = spark.range(6001).selectExpr(
        "0 as conv_id",
        "id as turn",
        "if(id % 2 = 0, 'user', 'assistant') as role",
        "least(id, 3999) || '.' as text",
    )
    parts = repair.repair_conversations(turns_df).orderBy("part").collect()
    assert len(parts) > 10 and max(len(part.audit) for part in parts) <= 513
    assert "".join(part.audit for part in parts) == "K" * 4001 + "D" * 2000 + "I"
    assert sum(part.duplicate for part in parts) == 2000 and parts[-1].turns == [
        ("assistant", "")
    ]


def test_handles_empty_input_and_rejects_zero_edit_cost(spark):
    assert repair.repair_conversations(conversations(spark, [])).collect() == []
    with pytest.raises(ValueError, match="positive cost"):
        EditCosts(insert=0)
