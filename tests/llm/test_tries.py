"""Prefix tries against plain Python; all chat turns are made up for the test."""

import collections

import pytest

from alertwise.llm.tries import id_digests, prefix_trie

TURNS = "conv_id {}, turn int, role string, text string, k1 long, depth string, t int"


def chats():
    hello, answer = ("user", "Hello"), ("assistant", "Hé, how can I help?")
    yield from enumerate([
        [hello], [hello, answer], [hello, answer], [hello, answer, ("user", "a")], [hello, answer, ("user", "b")],
        [("assistant", "Hello")], [(None, None)], [("", "")], [hello, hello], [], [("user", f"{i}") for i in range(300)],
        [("user", f"{i}") for i in range(250)], *[[hello, answer, ("user", "same")]] * 20])


@pytest.mark.parametrize("id_type", ["long", "string"])
def test_nodes_equal_plain_python(spark, id_type):
    name = (lambda i: f"c{i:03}") if id_type == "string" else int
    rows = [(name(i), None if turn == 0 else turn, *told, 7, "x", 0) for i, chat in chats() for turn, told in enumerate(chat)]
    rows.append((None, 1, "user", "a turn of no conversation", 7, "x", 0))
    ids = spark.createDataFrame([(name(i), "x") for i, _ in chats()], f"conv_id {id_type}, text string")
    nodes, ends = prefix_trie(spark.createDataFrame(rows, TURNS.format(id_type)).repartition(5), ids)

    members, ending = collections.defaultdict(list), collections.defaultdict(list)
    for i, chat in chats():
        told = tuple((role or "", text or "") for role, text in chat)
        ending[told].append(name(i))
        for depth in range(len(told) + 1):
            members[told[:depth]].append(name(i))
    children = collections.Counter(node[:-1] for node in members if node)
    leaves, saved = collections.Counter(), collections.Counter()
    for node, own in members.items():
        for depth in range(len(node) + 1):
            leaves[node[:depth]] += not children[node]
            saved[node[:depth]] += (len(own) - 1) * len(node[-1][1].encode()) if node else 0
    assert sorted((r.depth, r.conv_id, r.parent_conv_id or "", r.n_convs, r.n_children, r.n_leaves, r.saved_bytes)
                  for r in nodes.collect() if r.depth) == sorted(
        (len(node), min(own), min(members[node[:-1]]) or "", len(own), children[node], leaves[node], saved[node])
        for node, own in members.items() if node)
    root = nodes.where("depth = 0").first()
    assert (root.parent_conv_id, root.n_convs, root.n_leaves) == (None, len(list(chats())), leaves[()])
    found = collections.defaultdict(list)
    for row in ends.collect():
        found[row.k1, row.k2].append(row.conv_id)
    assert sorted(map(sorted, found.values())) == sorted(ending.values())


def test_digest_over_several_chunks(spark):
    import hashlib
    ends = spark.range(30000).selectExpr("id AS conv_id", "id % 2 AS k1", "0L AS k2")
    found = {r.k1: r.ids_sha256 for r in id_digests(ends).collect()}
    assert found == {k: hashlib.sha256(",".join(map(str, range(k, 30000, 2))).encode()).hexdigest() for k in (0, 1)}


def test_empty_tables(spark):
    empty = spark.createDataFrame([], TURNS.format("long"))
    assert prefix_trie(empty)[0].count() == 0
    assert prefix_trie(empty, spark.createDataFrame([(3,)], "conv_id long"))[0].count() == 1
