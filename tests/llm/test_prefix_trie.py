import hashlib
import random
from collections import defaultdict

from roomledger.llm import prefix_trie


def nodes(conversations):
    """The same trie from a dictionary of all prefixes."""
    members, ends = defaultdict(list), defaultdict(list)
    for conv_id, turns in conversations:
        path = tuple((r or "", t or "") for r, t in turns or ())
        for depth in range(len(path) + 1):
            members[path[:depth]].append(conv_id)
        ends[path].append(conv_id)
    out = []
    for p, ids in members.items():
        below = [q for q in members if q[: len(p)] == p]
        children = lambda node: sum(len(q) == len(node) + 1 and q[:-1] == node for q in below)
        saved = sum((len(members[q]) - 1) * len(q[-1][1].encode()) for q in below if q)
        digest = hashlib.sha256(",".join(map(str, sorted(ends[p]))).encode()).hexdigest()
        out.append((min(ids), len(p), min(members[p[:-1]]) if p else None, len(ids), children(p), sum(not children(q) for q in below), saved, digest))
    return sorted(out, key=str)


def test_equals_all_prefixes(spark, monkeypatch):
    rng = random.Random(6)
    say = lambda: (rng.choice(["user", "assistant", None]), rng.choice(["ja", "né", "语", "", None]))  # invented turns
    conversations = [(i * 3 - 50, [say() for _ in range(rng.randrange(5))]) for i in range(150)]
    conversations += [(1000 + i, [("user", "hello"), ("assistant", "hi")]) for i in range(120)]  # one that a third of all repeat
    conversations += [(2000, None), (2001, []), (2002, [("user", "x" * 5000)] * 60), (2003, [("user", "x" * 5000)] * 59), (1000, [("user", "hello"), ("assistant", "hi")])]
    frame = spark.createDataFrame([(*c, 1) for c in conversations] + [(None, None, 2)], "conv_id long, turns array<struct<role:string,text:string>>, depth int")
    expected = nodes(conversations)
    for turns in (prefix_trie.SHARD_TURNS, 25, 1):  # few shards, many, and one for each conversation
        monkeypatch.setattr(prefix_trie, "SHARD_TURNS", turns)
        assert sorted(map(tuple, prefix_trie.prefix_nodes(frame).collect()), key=str) == expected
    assert prefix_trie.prefix_nodes(frame.limit(0)).count() == 0


def test_tree_is_balanced():
    tree = prefix_trie.SearchTree()
    order = list(prefix_trie.median_first(1000))
    assert sorted(order) == list(range(1000))
    for turn in order:
        tree.insert([turn], [1], prefix_trie.np.array([turn]))
    depth = {tree.same[0]: 1}
    for node in range(2, len(tree.turn)):
        above = next(n for n in depth if node in (tree.low[n], tree.high[n]))
        depth[node] = depth[above] + 1
    assert max(depth.values()) == 10
