"""Repair conversations into alternating turns with minimum-cost edits.

Rows are grouped by conversation and reduced to a signature. The distinct signatures are sorted by
suffix and planned with ``assayer.llm.dawg``, and the plans are joined back and applied. The text
never leaves the JVM.

A long conversation is split into parts, each planned for every possible entry and exit state. Only
those plans go to a single task, which resolves the states between parts in two streaming passes.
"""

from collections.abc import Iterable, Iterator
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    collect_list,
    concat,
    count,
    desc,
    explode,
    expr,
    lit,
    octet_length,
    sort_array,
    struct,
    when,
)

from assayer.llm import dawg
from assayer.llm.corpus import map_rows, checkpoint_to_parquet
from assayer.llm.dawg import END, START, STATES, EditCosts, SuffixPlanner
from assayer.operators.joins import lookup_join
from assayer.operators.ordering import running_totals
from assayer.sizes import row_count, store

FAULTS = ("blank", "duplicate", "truncated")
FINDINGS = ("gaps", *FAULTS, "illegal")
# Fixed overhead added to each row's text size; this also caps the number of rows per part.
ROW_BYTES = 4096
ORDER = ["turn", "role", "text"]
WHITE_SPACE = " \t\n\v\f\r"
PLANS_SCHEMA = "signature string, plans array<struct<cost: double, script: string>>"
CHOICES_SCHEMA = "conv_id bigint, part bigint, choices array<struct<cost: double, script: string, exit: int>>"


def _group_into_parts(rows: DataFrame) -> DataFrame:
    turns = sort_array(collect_list(struct(*ORDER, "seen"))).alias("rows")
    return rows.groupBy("key", "part").agg(turns, bool_or("closes").alias("closes"))


def _split_long_conversations(rows: DataFrame, part_bytes: int) -> DataFrame:
    """Split into parts, flagging duplicates as ``seen`` and adding the prior row as ``before``."""
    positioned = checkpoint_to_parquet(
        running_totals(rows, ["size"], ORDER, ["key"]).selectExpr(
            "key",
            *ORDER,
            "size_so_far as reached",
            f"(size_so_far - size) div {part_bytes} as part",
            f"size_so_far div {part_bytes} as next_part",
            "size_so_far = size_total as closes",
            "sha2(text, 256) as digest",
        ),
        "turns",
    )
    dedup_keys = ["key", "role", "digest"]
    counts = positioned.groupBy(dedup_keys).agg(
        F.min("reached").alias("first"), count("*").alias("n")
    )
    joined = lookup_join(
        positioned, store(counts.filter("n > 1").drop("n")), dedup_keys, ["reached"]
    )
    boundary_rows = positioned.filter("next_part > part").selectExpr(
        "key", "next_part as part", "struct(turn, role) as before"
    )
    parts = _group_into_parts(
        joined.withColumn("seen", expr("(first < reached) is true"))
    )
    return parts.join(boundary_rows.hint("merge"), ["key", "part"], "left")


def _diagnose_parts(parts: DataFrame) -> DataFrame:
    """Add each part's ``FINDINGS`` counts and its ``symbols`` in reverse row order."""
    fault_expr = f"""case
        when btrim(row.text, '{WHITE_SPACE}') = '' then 'blank'
        when row.seen or array_position(said, said[at]) <= at then 'duplicate'
        when not row.text rlike '[.!?][{WHITE_SPACE}]*+\\\\z' then 'truncated'
    end"""
    role_initial = f"if(left(row.role, 1) in ('s', 'u', 'a'), left(row.role, 1), '{dawg.OTHER_ROLE}')"
    symbol_expr = f"""case
        when fault is null then {role_initial} when fault = 'truncated' then upper({role_initial})
        else '{dawg.FORCED_DELETE}'
    end"""
    previous = "if(at = 0, before, struct(rows[at - 1].turn as turn, rows[at - 1].role as role))"
    pair_expr = f"struct(row.turn as turn, row.role as role, {previous} as previous)"
    transition = "left(pair.previous.role, 1) || left(pair.role, 1)"
    gap_size = "greatest(pair.turn - pair.previous.turn - 1, 0)"
    return (
        parts.selectExpr("*", "arrays_zip(rows.role, rows.text) as said")
        .selectExpr(
            "*",
            f"transform(rows, (row, at) -> {fault_expr}) as faults",
            f"transform(rows, (row, at) -> {pair_expr}) as pairs",
        )
        .selectExpr(
            "key.conv_id",
            "part",
            "closes",
            "part = 0 and closes as is_whole",
            "rows",
            f"aggregate(pairs, 0L, (total, pair) -> total + {gap_size}) as gaps",
            *[
                f"bigint(size(filter(faults, f -> f = '{name}'))) as {name}"
                for name in FAULTS
            ],
            f"bigint(size(filter(pairs, pair -> {transition} not in ('su', 'ua', 'au')))) as illegal",
            f"reverse(array_join(zip_with(rows, faults, (row, fault) -> {symbol_expr}), '')) as symbols",
        )
    )


def _plan_repairs(requests: Iterable[dict], costs: EditCosts) -> Iterator[tuple]:
    planner = SuffixPlanner(costs)
    for request in requests:
        plans = planner.plans(request["signature"])
        yield request["signature"], [
            (float(plan.cost), "".join(plan.edits())) for plan in plans
        ]


def _choose_exits(parts: Iterable[dict]) -> Iterator[tuple]:
    """Choose each part's best script and exit state for every entry state (backward pass).

    All scripts for a part consume the same rows and end on the last one, so none is a prefix of
    another and ties can be broken by audit string within the part.
    """
    remaining_costs: list[float] = []
    for part in parts:
        exit_costs = [0.0] if part["closes"] else remaining_costs
        choices, remaining_costs = [], []
        for state in STATES:
            candidates = [
                (*end["plans"][state].values(), exit_state)
                for exit_state, end in enumerate(part["ends"])
            ]
            total_cost, _, choice = min(
                (
                    cost + exit_costs[exit_state],
                    script.translate(dawg.TO_AUDIT),
                    (cost, script, exit_state),
                )
                for cost, script, exit_state in candidates
            )
            choices.append(choice)
            remaining_costs.append(total_cost)
        yield part["conv_id"], part["part"], choices


def _trace_best_path(parts: Iterable[dict]) -> Iterator[tuple]:
    """Follow the optimal choices from the first part to the last (forward pass)."""
    state = START
    for part in parts:
        cost, script, state = part["choices"][state if part["part"] else START].values()
        yield part["conv_id"], part["part"], cost, script


def _resolve_edit_scripts(requests: DataFrame) -> DataFrame:
    """Return ``(conv_id, part, cost, script)`` given each part's ``plans`` per ``mark``."""
    exit_plans = sort_array(collect_list(struct("mark", "plans"))).alias("ends")
    parts = (
        requests.groupBy("conv_id", "part", "closes")
        .agg(exit_plans)
        .repartition("conv_id")
    )
    choices = map_rows(
        parts.sortWithinPartitions("conv_id", desc("part")),
        _choose_exits,
        CHOICES_SCHEMA,
    )
    output_schema = "conv_id bigint, part bigint, cost double, script string"
    return map_rows(
        choices.sortWithinPartitions("conv_id", "part"), _trace_best_path, output_schema
    )


def _apply_edit_scripts(parts: DataFrame) -> DataFrame:
    """Apply each part's edit ``script`` to its rows."""
    steps = "regexp_extract_all(script, '[ua]*[KDUA]|[ua]+', 0)"
    role = "case lower(edit) when 'u' then 'user' when 'a' then 'assistant' else row.role end"
    turn = f"struct({role} as role, if(edit in ('u', 'a'), '', row.text) as text)"
    turns = f"transform(array_remove(split(step, ''), 'D'), edit -> {turn})"
    return parts.selectExpr(
        "conv_id",
        "part",
        "is_whole",
        *FINDINGS,
        "bigint(cost) as cost",
        f"translate(script, '{dawg.SCRIPT_LETTERS}', '{dawg.AUDIT_LETTERS}') as audit",
        f"flatten(zip_with({steps}, rows, (step, row) -> {turns})) as turns",
    )


def repair_conversations(
    turns: DataFrame,
    costs: EditCosts = EditCosts(),
    *,
    part_bytes: int = 512 * ROW_BYTES,
) -> DataFrame:
    """Edit rows ``(conv_id, turn, role, text)`` so that their role initials match ``(s?(ua)+)?``.

    Only a row's first matching fault is counted: ``blank`` if it has only whitespace, ``duplicate``
    if its role and text appeared earlier, or ``truncated`` if it does not end in ``.``, ``!`` or
    ``?``. Blank and duplicate rows are deleted. The rest are kept, deleted or assigned another
    role, and empty turns are inserted, to minimise the total under ``costs``. Ties go to the repair
    whose ``audit`` (the initials D, I, K and R of its edits) sorts first in ASCII order.

    Returns one row per ``part`` of about ``part_bytes``, with ``conv_id``, ``is_whole``, ``gaps``
    (skipped turn numbers), a count per fault, ``illegal`` (invalid role transitions), ``cost``,
    ``audit`` and the repaired ``turns``. Summing the numbers and concatenating the rest over a
    conversation's parts in order gives the same result regardless of where it is split.

    Rows are ordered by turn (nulls first), then role and text. A null role or text is treated as
    empty, and rows with a null ``conv_id`` form one conversation. Repeated rows are duplicates. A
    very long text is never split and ends its part. Other columns are ignored, and empty input
    produces empty output.
    """
    rows = turns.selectExpr(
        "struct(bigint(conv_id) as conv_id) as key",
        "bigint(turn) as turn",
        *[f"coalesce(string({name}), '') as {name}" for name in ("role", "text")],
    ).withColumn("size", octet_length("text").cast("bigint") + ROW_BYTES)
    sizes = rows.groupBy("key").agg(F.sum("size").alias("size"))
    long_keys = store(sizes.filter(col("size") > part_bytes).select("key"))
    short_rows = (
        lookup_join(rows, long_keys, ["key"], ORDER, "anti")
        if row_count(long_keys)
        else rows
    )
    parts = _group_into_parts(
        short_rows.selectExpr("*", "0L as part", "false as seen", "true as closes")
    )
    parts = parts.withColumn(
        "before", lit(None).cast("struct<turn: bigint, role: string>")
    )
    if row_count(long_keys):
        long_rows = lookup_join(rows, long_keys, ["key"], ORDER, "semi")
        parts = parts.union(_split_long_conversations(long_rows, part_bytes))
    parts = checkpoint_to_parquet(_diagnose_parts(parts), "parts")

    exit_markers = when(col("closes"), lit([END])).otherwise(lit([*map(str, STATES)]))
    requests = parts.withColumn("mark", explode(exit_markers))
    requests = requests.withColumn("signature", concat("mark", "symbols"))
    signatures = requests.select("signature").distinct().orderBy("signature")
    plans = store(
        map_rows(signatures, partial(_plan_repairs, costs=costs), PLANS_SCHEMA)
    )
    planned = lookup_join(requests, plans, ["signature"], ["conv_id", "part"], "inner")

    start_plan_cols = (
        f"plans[{START}].{name} as {name}" for name in ("cost", "script")
    )
    repaired = _apply_edit_scripts(
        planned.filter("is_whole").selectExpr("*", *start_plan_cols)
    )
    if not row_count(long_keys):
        return repaired
    join_key = struct("conv_id", "part").alias("place")
    scripts = _resolve_edit_scripts(planned.filter("not is_whole")).select(
        join_key, "cost", "script"
    )
    split_parts = (
        parts.filter("not is_whole")
        .select("*", join_key)
        .join(scripts.hint("merge"), "place")
    )
    return repaired.union(_apply_edit_scripts(split_parts))
