"""All chat turns in these tests are synthetic."""

import hashlib
import random
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from hazecast.llm import prefix_trie, queries
from hazecast.operators.skew import BLOCK_ROWS_CONF_KEY
from hazecast.session import create_small_df
from tests.llm.support import LONG_TEXT, with_clashing_columns
from tests.support import column, settings

TURNS_SCHEMA = "conv_id long, turn long, role string, text string"


def brute_force_trie_nodes(conversations: dict[int, list[tuple[str, str]]]) -> Counter:
    """Compute the expected rows of `queries.trie_nodes` by enumerating every prefix."""
    members = defaultdict(list)
    for conv_id, turns in sorted(conversations.items()):
        for depth in range(len(turns) + 1):
            members[tuple(turns[:depth])].append(conv_id)
    n_children = Counter(node[:-1] for node in members if node)
    n_leaves, saved_bytes = Counter(), Counter()
    for node, ids in members.items():
        for depth in range(len(node) + 1):
            n_leaves[node[:depth]] += not n_children[node]
            saved_bytes[node[:depth]] += (
                (len(ids) - 1) * len(node[-1][1].encode()) if node else 0
            )
    rows = Counter()
    for node, ids in members.items():
        ending_ids = ",".join(
            str(conv_id) for conv_id in ids if len(conversations[conv_id]) == len(node)
        )
        position = ids[0], len(node), members[node[:-1]][0] if node else None
        counts = len(ids), n_children[node], n_leaves[node], saved_bytes[node]
        rows[*position, *counts, hashlib.sha256(ending_ids.encode()).hexdigest()] += 1
    return rows


def make_turns(spark, conversations: dict):
    rows = [
        (conv_id, 3 * n, *turn)
        for conv_id, turns in conversations.items()
        for n, turn in enumerate(turns)
    ]
    return create_small_df(
        spark, random.Random(0).sample(rows, len(rows)), TURNS_SCHEMA
    )


@pytest.fixture(scope="module")
def branching() -> dict:
    """Conversations that each extend a prefix of an earlier one, so they branch and end at all depths."""
    rng = random.Random(4)
    conversations = {-40: [("user", "é" * n) for n in range(27)]}
    for conv_id in range(-39, 60):
        base_turns = conversations[rng.choice([-40, *conversations])]
        new_turns = [
            (rng.choice(("user", "bot")), rng.choice(("a", "bb")))
            for _ in range(rng.randint(0, 4))
        ]
        conversations[conv_id] = (
            base_turns[: rng.choice([len(base_turns), rng.randint(1, len(base_turns))])]
            + new_turns
        )
    return conversations


@pytest.mark.parametrize(
    ("band_height", "block_rows"), [(3, 50_000), (27, 8), (64, 50_000)]
)
def test_trie_matches_brute_force_for_any_band_and_block_size(
    spark, branching, band_height, block_rows, monkeypatch
):
    monkeypatch.setattr(prefix_trie.build, "__defaults__", (None, None, band_height))
    monkeypatch.setattr(prefix_trie, "_IDS_PER_PIECE", 7)
    with settings(spark, {BLOCK_ROWS_CONF_KEY: str(block_rows)}):
        nodes = queries.trie_nodes(make_turns(spark, branching))
        assert Counter(map(tuple, nodes.collect())) == brute_force_trie_nodes(branching)


def test_rollup_rounds_grow_logarithmically_with_conversation_length(
    spark, monkeypatch
):
    strides = []
    original_subtree_totals = prefix_trie.subtree_totals

    def record_strides(*args):
        strides.append(args[6:])
        return original_subtree_totals(*args)

    monkeypatch.setattr(prefix_trie, "subtree_totals", record_strides)
    turns = spark.range(10_000).selectExpr(
        "id % 2 AS conv_id", "id AS turn", "'user' AS role", "'hi' AS text"
    )
    nodes = prefix_trie.build(turns, size=F.lit(5)).nodes
    assert column(nodes, "saved_tokens", "depth") == [25_000, *range(25_000, 0, -5)]
    assert strides == [(), (32,), (1024,)]


def test_edge_case_rows_map_to_expected_nodes(spark):
    rows = [
        (1, 5, "user", LONG_TEXT),
        (1, None, None, None),
        (2, 0, "", ""),
        (2, 1, "user", LONG_TEXT),
    ]
    rows += [
        (2**63 - 1, 0, "a", "b"),
        (2**63 - 1, 0, "a", "b"),
        (-(2**63), -9, "ab", ""),
        (None, 0, "user", "lost"),
    ]
    rows += [(3, 0, "", ""), (3, 1, "user", LONG_TEXT + "!")]
    turns = with_clashing_columns(
        create_small_df(spark, rows, TURNS_SCHEMA)
    ).selectExpr("*", "1 AS depth", "2 AS node")
    conv_ids_df = create_small_df(spark, [(7,), (7,), (1,), (None,)], "conv_id long")
    duplicates = dict.fromkeys((1, 2), [("", ""), ("user", LONG_TEXT)])
    others = {
        3: [("", ""), ("user", LONG_TEXT + "!")],
        7: [],
        2**63 - 1: [("a", "b")] * 2,
        -(2**63): [("ab", "")],
    }
    assert Counter(
        map(tuple, queries.trie_nodes(turns, conv_ids_df).collect())
    ) == brute_force_trie_nodes(duplicates | others)


def test_tied_turns_are_ordered_consistently_across_conversations(spark):
    rows = [
        (1, 0, "user", "x"),
        (1, 0, "user", "y"),
        (2, 4, "user", "y"),
        (2, 4, "user", "x"),
    ]
    assert column(
        prefix_trie.build(create_small_df(spark, rows, TURNS_SCHEMA)).nodes, "n_convs"
    ) == [2, 2, 2]


def test_empty_table_has_no_root(spark):
    assert queries.trie_nodes(create_small_df(spark, [], TURNS_SCHEMA)).isEmpty()


def test_nodes_with_turns_reconstruct_every_conversation(any_blocks, spark):
    prefix = [("system", "be brief"), ("user", "é" * 100_000)]
    repeated = [("user", "again")] * 20
    chats = {
        1: prefix,
        2: [*prefix, ("assistant", "")],
        3: [*prefix[:1], ("", "😀")],
        4: repeated,
        5: repeated[:9],
    }
    rows = [
        (conv_id, i or None, *(value or None for value in turn))
        for conv_id in chats
        for i, turn in enumerate(chats[conv_id])
    ]
    turns = with_clashing_columns(
        create_small_df(spark, [*rows, (None, 0, "user", "nobody's")], TURNS_SCHEMA)
    )
    trie = prefix_trie.build(turns)
    nodes = {
        row.node: row for row in prefix_trie.with_turns(trie.nodes, turns).collect()
    }

    def reconstruct_turns(node) -> list[tuple]:
        return (
            [*reconstruct_turns(nodes[node.parent]), (node.role, node.text)]
            if node.depth
            else []
        )

    assert {
        end.conv_id: reconstruct_turns(nodes[end.node])
        for end in trie.members.where("is_end").collect()
    } == chats
    assert len(nodes) == 25 and [
        (node.role, node.text) for node in nodes.values() if not node.depth
    ] == [(None, None)]
    assert prefix_trie.with_turns(trie.nodes.limit(0), turns.limit(0)).isEmpty()
