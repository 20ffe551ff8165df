"""The conversation trie against one built from the forked texts themselves."""

import hashlib
import random
import re
from collections import defaultdict
from zlib import crc32

from faultsift.llm import prefix_trie
from faultsift.llm.corpus_jobs import shared_conversation_starts
from faultsift.llm.prefix_trie import conversation_trie

TURNS = "conv_id long, turn int, role string, text string, depth string, owner string"
COLUMNS = ["conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens", "ends_sha256"]


def plain(turns, forks):
    """The rows of the trie, by the definition, from (conv, turn, role, text) and {conv: (base, head)}."""
    own = defaultdict(list)
    for c, turn, role, text in sorted(turns, key=lambda t: (t[0], t[1] is not None, t[1] or 0, t[2] or "", t[3] or "")):
        own[c].append((role or "", text or ""))
    members = defaultdict(list)
    for c, (base, head) in forks.items():
        built = own.get(base, [])[:head] + own.get(c, [])[head:]
        for d in range(len(built) + 1):
            members[tuple(built[:d])].append((c, d == len(built)))
    below = defaultdict(list)
    for node in members:
        if node:
            below[node[:-1]].append(node)
    sums = {}
    for node in sorted(members, key=len, reverse=True):
        words = len(re.findall(r"[^\x20\t-\r]+", node[-1][1])) if node else 0
        under = [sums[n] for n in below[node]]
        sums[node] = (sum(s[0] for s in under) or 1, (len(members[node]) - 1) * words + sum(s[1] for s in under))
    rows = []
    for node, who in members.items():
        ends = ",".join(map(str, sorted(c for c, last in who if last)))
        parent = min(members[node[:-1]])[0] if node else None
        rows.append((min(who)[0], len(node), parent, len(who), len(below[node]), *sums[node], hashlib.sha256(ends.encode()).hexdigest()))
    return sorted(rows, key=repr)


def found(spark, turns, forks):
    rows = spark.createDataFrame([(*t, "x", None) for t in turns], TURNS)
    result = conversation_trie(rows, spark.createDataFrame([(c, b, h) for c, (b, h) in forks.items()], "conv_id long, base_id long, head int"))
    assert result.columns == COLUMNS
    return sorted(map(tuple, result.collect()), key=repr)


def made_up(seed):
    """Invented chats of few different turns, so that many share their start."""
    rng = random.Random(seed)
    turns = []
    for c in range(-3, 60):
        for turn in range(rng.choice([0, 1, 2, 3, 5, 9])):
            text = rng.choice(["yes", "no\tand no", "", None])
            turns += [(c, rng.choice([turn, turn, None]), rng.choice(["user", None]), text)] * rng.choice([1, 1, 1, 2])
    return turns


def test_equals_a_trie_of_the_texts(spark):
    turns = made_up(1)
    forks = {c: (c - c % 7, crc32(str(c).encode()) % 4) for c in range(-3, 62)}
    assert found(spark, turns, forks) == plain(turns, forks)


def test_a_long_conversation_lies_in_many_parts(spark):
    turns = [(1, i, "user", f"made up {i % 3}") for i in range(3000)] + [(2, i, "user", f"made up {i % 3}") for i in range(40)]
    turns += [(3, i, "user", f"made up {(i + 1) % 3}") for i in range(3)]
    forks = {1: (1, 0), 2: (3, 5), 3: (2, 30), 4: (1, 2500)}
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        assert found(spark, turns, forks) == plain(turns, forks)
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")


def test_equal_fingerprints_are_made_anew(spark, monkeypatch):
    # Primes this small give many prefixes the same fingerprint, whatever the first hashes.
    monkeypatch.setattr(prefix_trie, "PRIMES", (5, 3, 2))
    tries = []
    real = prefix_trie._summed_turns
    monkeypatch.setattr(prefix_trie, "_summed_turns", lambda turns, salt: tries.append(salt) or real(turns, salt))
    turns = [(c, i, "user", f"made up {c % 8 * i}") for c in range(16) for i in range(3)]
    forks = {c: (0, 1) for c in range(16)}
    assert found(spark, turns, forks) == plain(turns, forks)
    assert len(tries) > 1


def test_without_turns_or_forks(spark):
    assert found(spark, [], {}) == []
    assert found(spark, [(None, 1, "user", "x")], {5: (1, 2), 6: (6, 0)}) == plain([], {5: (1, 2), 6: (6, 0)})


def test_whole_table(spark, data_dir):
    folder = f"{data_dir}/sf0.01"
    turns = [tuple(r) for r in spark.read.parquet(f"{folder}/conversations.parquet").select("conv_id", "turn", "role", "text").collect()]
    forks = {t[0]: (t[0] - t[0] % 20, crc32(str(t[0]).encode()) % 4) for t in turns}
    got = shared_conversation_starts(spark, folder)
    assert got.columns == COLUMNS
    assert sorted(map(tuple, got.collect()), key=repr) == plain(turns, forks)
