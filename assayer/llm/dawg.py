"""Compute minimum-cost conversation repairs using an automaton of shared suffixes.

A repair depends only on a conversation's *signature*, which has one symbol per row. Signatures are
minimised from the end: equal suffixes share one node of a directed acyclic word graph (DAWG). The
cost-to-go and the optimal remaining edits are computed once per node and grammar state, regardless
of how many conversations share the node.

Edits are encoded as an *edit script*: ``K`` keeps a row, ``D`` deletes it, ``U`` and ``A`` change
its role to user or assistant, and ``u`` and ``a`` insert a row with that role. An *audit* string
records only the edit types: ``K`` (keep), ``D`` (delete), ``R`` (rerole) and ``I`` (insert).
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from os.path import commonprefix
from typing import NamedTuple

# State machine for the grammar (s?(ua)+)?. Each state maps role initials to next states.
START, AFTER_SYSTEM, AFTER_USER, AFTER_ASSISTANT = STATES = range(4)
ROLE_TRANSITIONS = (
    {"s": AFTER_SYSTEM, "u": AFTER_USER},
    {"u": AFTER_USER},
    {"a": AFTER_ASSISTANT},
    {"u": AFTER_USER},
)
# For each state, the only role that a role change or an insertion may use.
EXPECTED_ROLES = "uuau"
# Symbol for any role other than s, u or a. Role symbols are upper case for truncated rows.
OTHER_ROLE = "o"
# Symbol for a row that must be deleted.
FORCED_DELETE = "x"
# A signature's last symbol selects its accepting states: END at the end of a conversation, or a
# state number when the next part continues from that state.
END = "$"
FINAL_STATES = {END: (START, AFTER_ASSISTANT)} | {
    str(state): (state,) for state in STATES
}
SCRIPT_LETTERS, AUDIT_LETTERS = "uaUA", "IIRR"
TO_AUDIT = str.maketrans(SCRIPT_LETTERS, AUDIT_LETTERS)


@dataclass(frozen=True)
class EditCosts:
    """The cost of each edit and of retaining a truncated row. Keeping any other row is free."""

    rerole: int = 3
    delete: int = 4
    insert: int = 3
    truncated: int = 3

    def __post_init__(self) -> None:
        if min(self.rerole, self.delete, self.insert) < 1 or self.truncated < 0:
            raise ValueError("edits must have a positive cost")


class Plan(NamedTuple):
    """A linked list of edits: the cost-to-go, the next edit, and a tail shared with other plans."""

    cost: float
    edit: str = ""
    rest: "Plan | None" = None

    def after(self, edit: str, cost: int) -> "Plan":
        """Return a new plan with ``edit`` prepended and its ``cost`` added."""
        return Plan(self.cost + cost, edit, self)

    def edits(self) -> Iterator[str]:
        """Yield the letters of the edit script in order."""
        plan = self
        while plan.rest:
            yield plan.edit
            plan = plan.rest


def _cheapest_plan(plans: list[Plan]) -> Plan:
    # A state's candidates start with different audit letters, so the first letter breaks ties.
    return min(plans, key=lambda plan: (plan.cost, plan.edit.translate(TO_AUDIT)))


class SuffixPlanner:
    """Computes repair plans for reversed signatures.

    Only the nodes of the most recent signature are cached. Passing signatures in sorted order
    traverses the graph depth first, so each node is still built only once.
    """

    def __init__(self, costs: EditCosts):
        self._costs, self._backwards = costs, ""
        self._nodes: list[list[Plan]] = []
        self.nodes_built = 0

    def _consuming(self, symbol: str, state: int, tails: list[Plan]) -> Plan:
        options = [tails[state].after("D", self._costs.delete)]
        if symbol != FORCED_DELETE:
            penalty = self._costs.truncated * symbol.isupper()
            targets = ROLE_TRANSITIONS[state]
            role = EXPECTED_ROLES[state]
            options.append(
                tails[targets[role]].after(role.upper(), self._costs.rerole + penalty)
            )
            if symbol.lower() in targets:
                options.append(tails[targets[symbol.lower()]].after("K", penalty))
        return _cheapest_plan(options)

    def _inserting(self, plans: list[Plan]) -> list[Plan]:
        # A third consecutive insertion would only return to the state reached by the first.
        for _ in range(2):
            plans = [
                _cheapest_plan(
                    [plan, plans[targets[role]].after(role, self._costs.insert)]
                )
                for plan, targets, role in zip(plans, ROLE_TRANSITIONS, EXPECTED_ROLES)
            ]
        return plans

    def _node(self, symbol: str) -> list[Plan]:
        """Compute the best plan from each state for ``symbol`` followed by the last cached node."""
        if self._nodes:
            return self._inserting(
                [self._consuming(symbol, s, self._nodes[-1]) for s in STATES]
            )
        terminal_plans = [
            Plan(0 if s in FINAL_STATES[symbol] else math.inf) for s in STATES
        ]
        # Insertions between two parts belong to the later one.
        return self._inserting(terminal_plans) if symbol == END else terminal_plans

    def plans(self, reversed_signature: str) -> list[Plan]:
        """Return the cheapest plan from each state, breaking ties by the smallest audit string."""
        prefix_len = len(commonprefix([reversed_signature, self._backwards]))
        del self._nodes[prefix_len:]
        for symbol in reversed_signature[prefix_len:]:
            self._nodes.append(self._node(symbol))
        self._backwards = reversed_signature
        self.nodes_built += len(reversed_signature) - prefix_len
        return self._nodes[-1]
