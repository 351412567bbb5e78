"""Repairs the structure of conversations with the cheapest edits, found by branch and bound.

A sound conversation has an optional system turn and then one or more pairs of a
user and an assistant turn, or no turn at all.  The edits of a conversation are
searched depth-first with an explicit stack:

- A bound below each suffix, from a simpler problem in which a conversation may
  end after any turn, tells what a prefix costs at least when it is completed.
- The best complete repair so far, by cost and then by its edits' initials,
  ends every prefix that can't beat it.
- Per place and expected role only the best prefix found is followed.

When the stack is empty, the best repair is proved to be the best of all.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

KEEP, REROLE, DELETE, INSERT = "K", "R", "D", "I"


@dataclass(frozen=True)
class Costs:
    """What an edit costs; ``truncated`` is added for a truncated turn that stays."""

    rerole: int = 1
    delete: int = 2
    insert: int = 5
    truncated: int = 5


# What a prefix has so far, and what each role's initial makes of it.
EMPTY, SYSTEM, USER, ASSISTANT = range(4)
NEXT = {EMPTY: {"s": SYSTEM, "u": USER}, SYSTEM: {"u": USER}, USER: {"a": ASSISTANT}, ASSISTANT: {"u": USER}}
COMPLETE = (EMPTY, ASSISTANT)
# The role that a new or changed turn gets: system turns are only ever kept.
WANTED = {EMPTY: "u", SYSTEM: "u", USER: "a", ASSISTANT: "u"}
ROLES = {"u": "user", "a": "assistant"}

WHITE_SPACE = " \t\n\v\f\r"
SENTENCE_ENDS = ".!?"

REPAIR = ("struct<blank: long, duplicate: long, truncated: long, illegal: long, cost: long, audit: string, "
          "turns: array<struct<role: string, text: string>>>")
# The same type for the rows that Python returns.
ARROW_REPAIR = pa.struct({
    **dict.fromkeys(("blank", "duplicate", "truncated", "illegal", "cost"), pa.int64()), "audit": pa.string(),
    "turns": pa.list_(pa.struct({"role": pa.string(), "text": pa.string()})),
})


def turn_faults(turns: list[tuple[str, str]]) -> list[str]:
    """The first fault of each turn: blank, a duplicate of an earlier one, truncated, or none (empty)."""
    seen, faults = set(), []
    for turn in turns:
        text = turn[1].rstrip(WHITE_SPACE)
        if not text:
            faults.append("blank")
        elif turn in seen:
            faults.append("duplicate")
        else:
            faults.append("" if text[-1] in SENTENCE_ENDS else "truncated")
        seen.add(turn)
    return faults


class _Prefix:
    """Edits up to a place: the last one and the prefix before it."""

    __slots__ = ("before", "cost", "edit", "length")

    def __init__(self, cost: int, edit: str = "", before: _Prefix | None = None):
        self.cost, self.edit, self.before = cost, edit, before
        self.length = before.length + 1 if before else 0

    def edits(self) -> Iterator[str]:
        """All edits, last one first."""
        prefix = self
        while prefix.before:
            yield prefix.edit
            prefix = prefix.before

    def beats(self, other: _Prefix | None) -> bool:
        """Whether it is cheaper, or costs the same with a smaller audit.

        Neither audit begins with the other: they would differ by insertions, and
        so in cost.  So the first difference decides, found from the end.
        """
        if other is None or self.cost != other.cost:
            return other is None or self.cost < other.cost
        a, b = self, other
        while a.length > b.length:
            a = a.before
        while b.length > a.length:
            b = b.before
        smaller = False
        while a is not b:
            if a.edit != b.edit:
                smaller = a.edit < b.edit
            a, b = a.before, b.before
        return smaller


def _choices(initial: str, fault: str, state: int, costs: Costs) -> list[tuple[int, str, int]]:
    """Edits of a turn: cost, initial of the edit and the state that follows."""
    found = [(costs.delete, DELETE, state)]
    if fault not in ("blank", "duplicate"):
        stays = costs.truncated if fault == "truncated" else 0
        if initial in NEXT[state]:
            found.append((stays, KEEP, NEXT[state][initial]))
        found.append((stays + costs.rerole, REROLE, NEXT[state][WANTED[state]]))
    return found


def _bounds(initials: list[str], faults: list[str], costs: Costs) -> list[list[int]]:
    """Least cost of the turns from each place on, per state, if a conversation may end anywhere."""
    bounds = [[0] * 4 for _ in range(len(initials) + 1)]
    for i in range(len(initials) - 1, -1, -1):
        rest = bounds[i + 1]
        least = [min(cost + rest[then] for cost, _, then in _choices(initials[i], faults[i], s, costs)) for s in range(4)]
        # One insertion, then another one, may come first.
        for _ in range(2):
            least = [min(least[s], costs.insert + least[NEXT[s][WANTED[s]]]) for s in range(4)]
        bounds[i] = least
    return bounds


def cheapest_edits(initials: list[str], faults: list[str], costs: Costs = Costs()) -> tuple[int, str]:
    """Cost and audit of the cheapest edits that make the turns sound; of equal ones the smallest audit in ASCII."""
    bounds, last = _bounds(initials, faults, costs), len(initials)
    best: _Prefix | None = None
    followed: dict[tuple[int, int], _Prefix] = {}
    stack = [(0, EMPTY, _Prefix(0))]
    while stack:
        i, state, prefix = stack.pop()
        if best is not None and prefix.cost + bounds[i][state] > best.cost:
            continue
        if not prefix.beats(followed.get((i, state))):
            continue
        followed[i, state] = prefix
        if i == last and state in COMPLETE and prefix.beats(best):
            best = prefix
        steps = [(costs.insert, INSERT, NEXT[state][WANTED[state]], i)]
        if i < last:
            steps += [(cost, edit, then, i + 1) for cost, edit, then in _choices(initials[i], faults[i], state, costs)]
        # The most promising step comes last, so it is taken first.
        steps.sort(key=lambda step: (step[0] + bounds[step[3]][step[2]], step[1]), reverse=True)
        stack += [(place, then, _Prefix(prefix.cost + cost, edit, prefix)) for cost, edit, then, place in steps]
    return best.cost, "".join(best.edits())[::-1]


def repaired_turns(turns: list[tuple[str, str]], audit: str) -> list[tuple[str, str]]:
    """The turns after the edits that ``audit`` names."""
    left, state, out = iter(turns), EMPTY, []
    for edit in audit:
        role, text = ("", "") if edit == INSERT else next(left)
        if edit == DELETE:
            continue
        if edit != KEEP:
            role = ROLES[WANTED[state]]
        out.append((role, text))
        state = NEXT[state][role[0]]
    return out


def _repair(turns: list[tuple[str, str]], costs: Costs) -> dict:
    faults, initials = turn_faults(turns), [role[:1] for role, _ in turns]
    cost, audit = cheapest_edits(initials, faults, costs)
    legal = {"su", "ua", "au"}
    return {
        **{fault: faults.count(fault) for fault in ("blank", "duplicate", "truncated")},
        "illegal": sum(a + b not in legal for a, b in zip(initials, initials[1:], strict=False)),
        "cost": cost,
        "audit": audit,
        "turns": [{"role": role, "text": text} for role, text in repaired_turns(turns, audit)],
    }


def repair_conversations(turns: DataFrame, costs: Costs = Costs()) -> DataFrame:
    """Faults, cheapest edits and repaired turns of each conversation.

    ``turns`` has ``conv_id``, ``turn``, ``role`` and ``text``; other columns are
    left aside.  Turns are taken by number, those without one first, ties by role
    and text.  A missing role or text counts as empty, so such a turn can't be kept
    as it is.  ``gaps`` counts the numbers missing between the first and the last
    turn.  Texts of a conversation are together in one task, those of different
    conversations are not.
    """
    @F.arrow_udf(REPAIR)
    def repaired(conversations: pa.Array) -> pa.Array:
        rows = ([(t["role"], t["text"]) for t in conversation.as_py()] for conversation in conversations)
        return pa.array([_repair(conversation, costs) for conversation in rows], ARROW_REPAIR)

    empty = F.lit("")
    turn = F.struct("turn", F.coalesce("role", empty).alias("role"), F.coalesce("text", empty).alias("text"))
    grouped = turns.groupBy("conv_id").agg(F.sort_array(F.collect_list(turn)).alias("turns"))
    numbers = F.array_distinct(F.filter("turns.turn", lambda number: number.isNotNull()))
    gaps = F.coalesce(F.array_max(numbers) - F.array_min(numbers) + 1 - F.size(numbers), F.lit(0)).cast("long")
    return grouped.select("conv_id", gaps.alias("gaps"), repaired("turns").alias("repair")).select("conv_id", "gaps", "repair.*")
