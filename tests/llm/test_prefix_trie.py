"""The trie of conversation prefixes and the list ranking behind it, against
plain versions on small made-up conversations."""

from __future__ import annotations

import hashlib
import random

import pytest

from shoplens.llm import prefix_trie as trie_module
from shoplens.llm.list_ranking import list_positions
from shoplens.llm.prefix_trie import number_turns, prefix_trie

TURNS = "conv_id long, turn int, role string, text string, depth string"


def plain_trie(rows: list[tuple], more: list[int] = ()) -> set[tuple]:
    """The same table by listing every prefix of every conversation."""
    talks = {c: [] for c in more}
    for c, turn, role, text, _ in rows:
        if c is not None:
            talks.setdefault(c, []).append((turn is not None, turn or 0, role or "", text or ""))
    members, ends = {}, {}
    for c, turns in talks.items():
        turns = tuple(t[2:] for t in sorted(turns))
        for d in range(len(turns) + 1):
            members.setdefault(turns[:d], []).append(c)
        ends.setdefault(turns, []).append(c)
    children = {}
    for p in members:
        if p:
            children.setdefault(p[:-1], []).append(p)

    def below(p):
        leaves = saved = 0
        stack = [p]
        while stack:
            q = stack.pop()
            leaves += q not in children
            saved += (len(members[q]) - 1) * len(q[-1][1].encode()) if q else 0
            stack += children.get(q, [])
        return leaves, saved

    return {(min(m), len(p), min(members[p[:-1]]) if p else None, len(m), len(children.get(p, [])), *below(p),
             hashlib.sha256(",".join(map(str, sorted(ends.get(p, [])))).encode()).hexdigest())
            for p, m in members.items()}


@pytest.fixture(scope="module")
def talks() -> list[tuple]:
    pick = random.Random(3)
    rows = [(c, t, pick.choice(["user", "assistant", None]), pick.choice(["hé", "b", "", None]), "other")
            for c in range(-3, 60) for t in range(pick.randint(1, 6))]
    rows += [(100, t, "user", f"turn {t % 7}", None) for t in range(300)]  # much longer than all others
    rows += [(101, None, "user", "no turn", None), (101, 1, "user", "b", None), (101, 1, "user", "a", None),
             (101, 1, "user", "a", None), (None, 0, "user", "no conversation", None)]
    pick.shuffle(rows)
    return rows


def test_trie_equals_listing_all_prefixes(spark, talks, monkeypatch):
    monkeypatch.setattr(trie_module, "_SIBLING_BITS", 1)
    monkeypatch.setattr(trie_module, "_TOUR_BITS", 3)
    turns = spark.createDataFrame(talks, TURNS).repartition(3)
    more = spark.createDataFrame([(100,), (500,), (-7,), (None,)], "conv_id long")
    found = prefix_trie(turns, more, walk_rows=50)
    assert found.columns == ["conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves",
                             "saved_tokens", "ends_sha256"]
    rows = [tuple(r) for r in found.collect()]
    assert len(rows) == len(set(rows))
    assert set(rows) == plain_trie(talks, [100, 500, -7])


def test_without_conversations_there_is_no_trie(spark):
    none = spark.createDataFrame([], TURNS)
    assert prefix_trie(none).count() == 0
    turnless = prefix_trie(none, spark.createDataFrame([(4,), (2,)], "conv_id long")).collect()
    assert [r[:7] for r in turnless] == [(2, 0, None, 2, 0, 1, 0)]


def test_turns_are_numbered_across_parts(spark, talks):
    got = number_turns(spark.createDataFrame(talks, TURNS).repartition(5)).where("conv_id = 100")
    assert sorted((r.position, r.text) for r in got.collect()) == [(t, f"turn {t % 7}") for t in range(300)]


@pytest.mark.parametrize("n", [0, 1, 2, 700])
def test_list_positions(spark, n):
    ids = random.Random(n).sample(range(-1000, 1000), n)
    links = spark.createDataFrame(list(zip(ids, [*ids[1:], None])), "id long, next long").repartition(4)
    got = {r.id: r.position for r in list_positions(links, walk_rows=20).collect()}
    assert got == {x: i for i, x in enumerate(ids)}
