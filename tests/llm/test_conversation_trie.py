"""The prefix tree of conversations against dictionaries of all beginnings."""

from __future__ import annotations

import hashlib
import random
import zlib
from collections import defaultdict

import pytest

from cadence.llm import conversation_trie
from cadence.llm.conversation_trie import conversation_nodes, number_turns, prefix_nodes, shared_opening_nodes

RNG = random.Random(4)
COLUMNS = ["conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens", "ends_sha256"]

# Turns made up for the test: few different ones, so that conversations share beginnings.
TURNS = [("user", "a"), ("user", "bé"), ("system", ""), (None, "a"), ("user", None)]


def expected(conversations: dict[int, list[tuple[str, str]]]) -> list[tuple]:
    members, ends = defaultdict(list), defaultdict(list)
    for conv_id, turns in sorted(conversations.items()):
        for depth in range(len(turns) + 1):
            members[tuple(turns[:depth])].append(conv_id)
        ends[tuple(turns)].append(conv_id)
    children, leaves, saved = defaultdict(int), defaultdict(int), defaultdict(int)
    for node in members:
        children[node[:-1]] += bool(node)
    for node, own in members.items():
        for depth in range(len(node) + 1):
            leaves[node[:depth]] += not children[node]
            saved[node[:depth]] += (len(own) - 1) * len(node[-1][1].encode()) if node else 0
    return [(own[0], len(node), members[node[:-1]][0] if node else None, len(own), children[node], leaves[node], saved[node],
             hashlib.sha256(",".join(map(str, ends[node])).encode()).hexdigest()) for node, own in members.items()]


def plain(rows: list[tuple]) -> dict[int, list[tuple[str, str]]]:
    """The turns of each conversation in order; rows are (conv_id, turn, role, text)."""
    held = defaultdict(list)
    for conv_id, turn, role, text in rows:
        if conv_id is not None:
            content = (role or "", text or "")
            digest = hashlib.md5(f"{len(content[0].encode())}:{content[0]}{content[1]}".encode()).hexdigest()
            held[conv_id].append((turn is not None, turn or 0, digest, content))
    return {c: [t[3] for t in sorted(turns)] for c, turns in held.items()}


def same(got, conversations) -> None:
    key = lambda r: tuple(-1 if v is None else v for v in r)
    assert got.columns == COLUMNS
    assert sorted(map(tuple, got.collect()), key=key) == sorted(expected(conversations), key=key)


ROWS = [(c, t if RNG.random() < .95 else None, *RNG.choice(TURNS)) for c in range(400) for t in range(RNG.choice([1, 2, 3, 5]))]
ROWS += [(400 + c, t, "user", "a") for c in range(200) for t in range(3)]  # many equal conversations
ROWS += [(700 + c, t, "user", "a" if t < 40 or t % 3 else str(c)) for c in range(4) for t in range(90)]  # long ones
ROWS += [(None, 0, "user", "no conversation"), *ROWS[:9]]


@pytest.fixture(scope="module")
def conversations(spark):
    rows = [(*r, 0, 0) for r in RNG.sample(ROWS, len(ROWS))]
    return spark.createDataFrame(rows, "conv_id long, turn long, role string, text string, depth int, place int").repartition(4)


def test_equals_dictionaries_of_beginnings(conversations):
    same(conversation_nodes(conversations), plain(ROWS))


@pytest.mark.parametrize("section_turns", [1, 2, 7])
def test_sections_and_ranges_change_nothing(conversations, monkeypatch, section_turns):
    monkeypatch.setattr(conversation_trie, "ROWS_IN_A_RANGE", 30)
    turns = number_turns(conversations.filter("conv_id < 702")).persist()
    same(prefix_nodes(turns, turns.select("conv_id").distinct(), section_turns), {c: t for c, t in plain(ROWS).items() if c < 702})


def test_conversations_with_shared_openings(spark, conversations, tmp_path):
    conversations.filter("conv_id % 35 <> 0 OR conv_id IS NULL").write.parquet(f"{tmp_path}/conversations.parquet")
    held = {c: turns for c, turns in plain(ROWS).items() if c % 35}
    rebuilt = {}
    for c, turns in held.items():
        opening = zlib.crc32(str(c).encode()) % 9
        rebuilt[c] = held.get(c - c % 5, [])[:opening] + turns[opening:]
    assert any(not turns for turns in rebuilt.values())
    same(shared_opening_nodes(spark, str(tmp_path)), rebuilt)


def test_no_conversations_give_no_nodes(spark):
    assert conversation_nodes(spark.createDataFrame([], "conv_id long, turn long, role string, text string")).collect() == []
