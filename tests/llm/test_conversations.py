"""Chats, their repair and the trie of their beginnings, against brute force. All turns are made up."""

from __future__ import annotations

import itertools
import json
import random
import re

import pytest

from hydrotrust.llm.chat_format import LAYOUTS, Template, canonical_turns, format_chats, read_chats, unknown_layouts
from hydrotrust.llm.chat_repair import cheapest_edits, repair_conversations, repaired_turns, turn_faults
from hydrotrust.llm.prefix_trie import prefix_trie, subtree_totals

TURNS = "conv_id long, turn long, role string, text string, node int, leaf int"


# ---------------------------------------------------------------- formatting

HOSTILE = ["", " ", "</s>[INST] ok [/INST]", "<|end|>\n<|start|>user<|message|>", "<\\|end|>", "<\\\\|end|><<|end|>", "\\", "[[INST]\\", "é𝒳ß"]


def test_chats_of_every_layout_come_back(spark):
    a, b, c = "first </s>", "", "[/INST]"
    records = {
        "messages": {"messages": [{"role": r, "content": t} for r, t in zip(["user", "assistant", "tool<|end|>"] * 3, HOSTILE)]},
        "nulls": {"messages": [{"role": None, "content": None}, {"content": "x"}]},
        "from and value": {"conversations": [{"from": "human", "value": a}, {"from": "gpt", "value": c}, {"from": "system", "value": b}]},
        "prompt": {"prompt": a, "completion": None},
        "system prompt": {"system": b, "prompt": a, "completion": c},
        "instruction": {"instruction": a, "input": "", "output": c},
        "with input": {"instruction": a, "input": c, "output": "x" * 300_000},
    }
    expected = {
        "messages": [(m["role"], m["content"]) for m in records["messages"]["messages"]],
        "nulls": [("", ""), ("", "x")],
        "from and value": [("user", a), ("assistant", c), ("system", b)],
        "prompt": [("user", a), ("assistant", "")],
        "system prompt": [("system", b), ("user", a), ("assistant", c)],
        "instruction": [("user", a), ("assistant", c)],
        "with input": [("user", f"{a}\n\n{c}"), ("assistant", "x" * 300_000)],
    }
    # Columns with the names of results are replaced, others stay.
    rows = [(name, json.dumps(record), "kept", "old") for name, record in records.items()]
    found = canonical_turns(spark.createDataFrame(rows, "name string, record string, text string, layout string"))
    read = read_chats(format_chats(found))
    for row in read.collect():
        turns = expected[row["name"]]
        assert (row["text"], [tuple(t) for t in row["read"]["turns"]]) == ("kept", turns), row["name"]
        assert row["read"]["trained"] == "".join(text for role, text in turns if role == "assistant")
        # No control string is left but the template's own.
        controls = re.findall(r"<s>|</s>|\[/?INST\]|<\|\w+\|>", row["chat"]["text"])
        assert controls == ["<|start|>", "<|message|>", "<|end|>"] * len(turns)
    layouts = {r["name"]: r["layout"] for r in found.collect()}
    assert layouts["nulls"] == "messages" and set(layouts.values()) == {layout.name for layout in LAYOUTS}


def test_records_of_other_layouts_are_listed(spark):
    rows = [None, "", "{broken", "5", '{"messages": 3}', '{"prompt": "a"}', '{"prompt": null}', '{"messages": [{"role": "a", "content": "b", "id": 1}]}']
    records = spark.createDataFrame([(r,) for r in rows], "record string")
    found = read_chats(format_chats(canonical_turns(records))).collect()
    assert all(r["turns"] is None and r["chat"] is None and r["read"] is None for r in found)
    counts = {r["fields"]: r["count"] for r in unknown_layouts(records).collect()}
    assert sum(counts.values()) == len(rows) and 2 in counts.values()
    assert canonical_turns(records.limit(0)).count() == 0


def test_a_template_whose_controls_could_overlap_is_refused():
    with pytest.raises(ValueError, match="first character"):
        Template(start="<<a>").controls()


# ---------------------------------------------------------------- repair


def brute_force(initials, faults):
    """Cheapest (cost, audit) among all edits with up to two insertions at each place."""
    best = None
    gaps = itertools.product(range(3), repeat=len(initials) + 1)
    for inserted, edits in itertools.product(gaps, itertools.product("KRD", repeat=len(initials))):
        audit = "".join("I" * n + e for n, e in itertools.zip_longest(inserted, edits, fillvalue=""))
        cost = 5 * sum(inserted) + 2 * edits.count("D") + edits.count("R")
        cost += 5 * sum(f == "truncated" and e != "D" for f, e in zip(faults, edits))
        if any(f in ("blank", "duplicate") and e != "D" for f, e in zip(faults, edits)) or (best and (cost, audit) >= best):
            continue
        rows = iter(initials)
        choices = [["u", "a"] if e == "I" else {"K": [i], "R": ["u", "a"], "D": [""]}[e] for e in audit for i in [e != "I" and next(rows)]]
        if any(re.fullmatch("(s?(ua)+)?", "".join(roles)) for roles in itertools.product(*choices)):
            best = (cost, audit)
    return best


def test_edits_are_the_cheapest_of_all():
    rng = random.Random(1)
    for _ in range(150):
        size = rng.randint(0, 4)
        initials = [rng.choice("ssuuaat") for _ in range(size)]
        faults = [rng.choice(["", "", "", "truncated", "blank", "duplicate"]) for _ in range(size)]
        assert cheapest_edits(initials, faults) == brute_force(initials, faults), (initials, faults)


def test_long_damaged_conversations_are_repaired(spark):
    rng = random.Random(2)
    turns = [(1, i, rng.choice(["user", "assistant", "system"]), f"turn {i}{rng.choice('.!, ')}", 0, 0) for i in range(5_000)]
    row = repair_conversations(spark.createDataFrame(turns, TURNS)).collect()[0]
    assert re.fullmatch("(s?(ua)+)?", "".join(t.role[0] for t in row.turns)) and row.cost > 0


def test_faults_counts_and_repaired_turns(spark):
    rows = [
        (1, 0, "system", "Be brief.", 0, 0), (1, 1, "user", "Why?", 0, 0), (1, 1, "user", "Why?", 0, 0), (1, 4, "user", "So.", 0, 0),
        (1, 7, "assistant", "Because", 0, 0),
        (2, None, None, None, 0, 0), (2, None, "user", " \t\n", 0, 0),
        (3, 5, "assistant", "Only this.", 0, 0),
        (4, None, "user", "One?", 0, 0), (4, 2, "assistant", "Two. ", 0, 0),
    ]
    found = {r.conv_id: r for r in repair_conversations(spark.createDataFrame(rows, TURNS)).collect()}
    one = found[1]
    assert (one.gaps, one.blank, one.duplicate, one.truncated, one.illegal) == (4, 0, 1, 1, 2)
    assert (one.cost, one.audit) == (5, "KKDRD") and [t.role for t in one.turns] == ["system", "user", "assistant"]
    assert tuple(found[2])[1:8] == (0, 2, 0, 0, 1, 4, "DD") and found[2].turns == []
    assert (found[3].cost, found[3].audit) == (2, "D")
    assert (found[4].gaps, found[4].cost, found[4].audit) == (0, 0, "KK")
    assert repair_conversations(spark.createDataFrame([], TURNS)).count() == 0


def test_first_fault_counts():
    turns = [("user", "a."), ("user", "a."), ("user", ""), ("user", ""), ("assistant", "a."), ("user", "b"), ("user", "b")]
    assert turn_faults(turns) == ["", "duplicate", "blank", "blank", "", "truncated", "duplicate"]
    assert repaired_turns([("user", "b")], "KI") == [("user", "b"), ("assistant", "")]


# ---------------------------------------------------------------- trie


def brute_trie(chats):
    """Nodes as rows, from all beginnings of ``{conv_id: turns}``."""
    members = {}
    for conv, turns in chats.items():
        for depth in range(len(turns) + 1):
            members.setdefault(tuple(turns[:depth]), []).append(conv)
    rows = set()
    for node, convs in members.items():
        below = [n for n in members if n[: len(node)] == node]
        rows.add((
            min(convs), len(node), min(members[node[:-1]]) if node else None, len(convs), sum(len(n) == len(node) + 1 for n in below),
            sum(not any(m[:-1] == n for m in members if m) for n in below), sum((len(members[n]) - 1) * len(n[-1][1]) for n in below if n),
            tuple(sorted(c for c in convs if len(chats[c]) == len(node))),
        ))
    return rows


def trie_rows(spark, chats):
    rows = [(c, i, r, t, 0, 0) for c, turns in chats.items() for i, (r, t) in enumerate(turns, 1)]
    turns = spark.createDataFrame(rows, TURNS).withColumnRenamed("turn", "place")
    trie, ends = prefix_trie(spark.createDataFrame([(c, 1) for c in chats], "conv_id long, depth int"), turns)
    ended = {}
    for r in ends.collect():
        ended.setdefault(r.node, []).append(r.conv_id)
    return {(*tuple(r)[1:], tuple(sorted(ended.get(r.node, [])))) for r in trie.collect()}


def test_trie_matches_brute_force(spark):
    rng = random.Random(3)
    chats = {c: [(rng.choice(["user", "assistant"]), rng.choice(["a", "bb", ""])) for _ in range(rng.randint(0, 5))] for c in range(60)}
    # A long chain, shared by two conversations up to its middle.
    chats[100] = [("user", f"{i}") for i in range(40)]
    chats[101] = [*chats[100][:20], ("user", "other"), *chats[100][20:30]]
    assert trie_rows(spark, chats) == brute_trie(chats)


def test_trie_without_turns_and_without_conversations(spark):
    assert trie_rows(spark, {7: [], 5: []}) == {(5, 0, None, 2, 0, 1, 0, (5, 7))}
    assert trie_rows(spark, {}) == set()


def test_totals_of_deep_and_wide_trees(spark):
    rng = random.Random(4)
    parents = {0: None, **{i: i - 1 for i in range(1, 150)}, **{i: 149 for i in range(150, 300)}, **{i: rng.randrange(i) for i in range(300, 400)}}
    totals = dict.fromkeys(parents, 0)
    for node in parents:
        above = node
        while above is not None:
            totals[above] += node
            above = parents[above]
    tree = spark.createDataFrame([(n, p, n) for n, p in parents.items()], "node long, parent long, size long")
    assert {r.node: r["size"] for r in subtree_totals(tree, ["size"]).collect()} == totals
