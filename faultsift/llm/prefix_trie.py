"""Trie of conversations that share their first turns.

A conversation may be a fork: the first turns of another one, then its own. Its prefixes are
told apart by fingerprints that compose. Turn number i with hash x adds x * R^i modulo a
prime, so the fingerprint of a part of a conversation is the difference of two running sums,
and a power of R moves it to another position. The head of the base and the fork's own rest are
combined in this way; no forked text is ever put together. Running sums are composed of
parts too, so that a very long conversation is summed up in many tasks.

A node is a distinct prefix. It is stored with the digest of its last turn and its parent's
fingerprint; if any fingerprint stands for two of these, all are made anew with another hash.

Of the members of a node, the one with the smallest id owns it. A conversation owns all its
prefixes from some depth on, so sums over a subtree, where each node counts once, are sums
over the members of what they own, and need no walk through the tree.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from faultsift.llm.storage import stored

PRIMES = (2147483647, 2147483629, 2147483587)
R = 1_000_003
#: Bits of a turn's number; longer conversations don't occur.
TURN_BITS = 31
WORD = r"[^\x20\x09-\x0D]+"
#: Ids that lie in one range of this size are joined into one piece of text.
ID_RANGE = 1 << 16


def _power(exponent: str, lane: int, inverse: bool = False) -> Column:
    """R to the power of a column, or to its negative, modulo the lane's prime."""
    prime = PRIMES[lane]
    base = pow(R, -1, prime) if inverse else R
    # As one text, since % and * are taken from left to right; built of columns, it takes seconds.
    factors = (f"if((cast({exponent} as bigint) & {1 << bit}L) != 0, {pow(base, 1 << bit, prime)}L, 1L)" for bit in range(TURN_BITS))
    return F.expr(f" % {prime}L * ".join(factors) + f" % {prime}L")


def _lanes(make) -> list[Column]:
    return [make(k) for k in range(len(PRIMES))]


def _summed_turns(turns: DataFrame, salt: int) -> DataFrame:
    """Turns (conv, at, part, ref, words) in order, with number i, words and fingerprint up to each turn.

    Adds i, sum_words, s0.. (fingerprint of the first i turns) and e0.. (what turn i adds to it).
    """
    segment = Window.partitionBy("conv", "part").orderBy("at")
    upto = segment.rowsBetween(Window.unboundedPreceding, 0)
    local = turns.withColumn("j", F.row_number().over(segment))
    local = local.select("*", *_lanes(lambda k: (F.pmod(F.xxhash64(F.lit(salt + k), "ref"), F.lit(PRIMES[k])) * _power("j", k) % PRIMES[k]).alias(f"x{k}")))
    local = local.select("*", F.sum("words").over(upto).alias("w"), *_lanes(lambda k: (F.sum(f"x{k}").over(upto) % PRIMES[k]).alias(f"y{k}")))
    local = stored(local, "turn-sums")

    before = Window.partitionBy("conv").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    none = F.lit(0).cast("long")
    parts = local.groupBy("conv", "part").agg(F.max("j").alias("n"), F.sum("words").alias("n_words"), *_lanes(lambda k: (F.sum(f"x{k}") % PRIMES[k]).alias(f"t{k}")))
    parts = parts.withColumn("o", F.coalesce(F.sum("n").over(before), none)).withColumn("o_words", F.coalesce(F.sum("n_words").over(before), none))
    moved = parts.select("*", *_lanes(lambda k: (F.col(f"t{k}") * _power("o", k) % PRIMES[k]).alias(f"m{k}")))
    offsets = moved.select("conv", "part", "o", "o_words", *_lanes(lambda k: (F.coalesce(F.sum(f"m{k}").over(before), none) % PRIMES[k]).alias(f"a{k}")))
    joined = local.join(offsets, ["conv", "part"]).select("*", *_lanes(lambda k: _power("o", k).alias(f"q{k}")))
    return joined.select(
        "conv",
        (F.col("o") + F.col("j")).alias("i"),
        "ref",
        "words",
        (F.col("o_words") + F.col("w")).alias("sum_words"),
        *_lanes(lambda k: ((F.col(f"a{k}") + F.col(f"y{k}") * F.col(f"q{k}")) % PRIMES[k]).alias(f"s{k}")),
        *_lanes(lambda k: (F.col(f"x{k}") * F.col(f"q{k}") % PRIMES[k]).alias(f"e{k}")),
    )


def _members(sums: DataFrame, forks: DataFrame) -> DataFrame:
    """One row for every forked conversation and each of its prefixes, the empty one included.

    Gives conv, depth, f0.. (fingerprint), p0.. (that of the prefix one turn shorter), ref,
    words (both of the last turn), before (words before it), length and total (the whole
    conversation's turns and words).
    """
    none = F.lit(0).cast("long")
    sizes = sums.groupBy("conv").agg(F.max("i").alias("size"), F.max("sum_words").alias("size_words"))
    base_sizes = sizes.select(F.col("conv").alias("base"), F.col("size").alias("base_size"))
    f = forks.join(sizes, "conv", "left").join(base_sizes, "base", "left").select(
        "conv", "base", "head", F.coalesce("size", none).alias("size"), F.coalesce("size_words", none).alias("size_words"),
        F.least("head", F.coalesce("base_size", none)).alias("k"),
    )
    at = lambda conv, i, name: sums.select(F.col("conv").alias(conv), F.col("i").alias(i), F.col("sum_words").alias(f"{name}_words"), *_lanes(lambda k: F.col(f"s{k}").alias(f"{name}{k}")))
    f = f.join(at("conv", "head", "own"), ["conv", "head"], "left").join(at("base", "k", "bas"), ["base", "k"], "left")
    f = f.na.fill(0, [c for c in f.columns if c.startswith(("own", "bas")) and c != "base"]).withColumn("short", F.col("head") - F.col("k"))
    rest = F.greatest(F.col("size") - F.col("head"), none)
    total = F.col("bas_words") + F.when(rest > 0, F.col("size_words") - F.col("own_words")).otherwise(none)
    f = stored(f.select("*", (F.col("k") + rest).alias("length"), total.alias("total"), *_lanes(lambda k: _power("short", k, inverse=True).alias(f"q{k}"))), "forks")

    empty = f.select(
        "conv", none.alias("depth"), *_lanes(lambda k: none.alias(f"f{k}")), *_lanes(lambda k: F.lit(-1).cast("long").alias(f"p{k}")),
        F.lit(b"").alias("ref"), none.alias("words"), none.alias("before"), "length", "total",
    )
    heads = f.select("conv", "k", "length", "total", F.col("base").alias("b")).join(sums.withColumnRenamed("conv", "b"), "b").where(F.col("i") <= F.col("k")).select(
        "conv", F.col("i").alias("depth"), *_lanes(lambda k: F.col(f"s{k}").alias(f"f{k}")), *_lanes(lambda k: F.pmod(F.col(f"s{k}") - F.col(f"e{k}"), F.lit(PRIMES[k])).alias(f"p{k}")),
        "ref", "words", (F.col("sum_words") - F.col("words")).alias("before"), "length", "total",
    )
    moved = lambda k, less: F.pmod(F.col(f"bas{k}") + F.pmod(F.col(f"s{k}") - less - F.col(f"own{k}"), F.lit(PRIMES[k])) * F.col(f"q{k}"), F.lit(PRIMES[k]))
    rests = sums.join(f, "conv").where(F.col("i") > F.col("head")).select(
        "conv", (F.col("i") - F.col("short")).alias("depth"), *_lanes(lambda k: moved(k, F.lit(0)).alias(f"f{k}")), *_lanes(lambda k: moved(k, F.col(f"e{k}")).alias(f"p{k}")),
        "ref", "words", (F.col("bas_words") + F.col("sum_words") - F.col("own_words") - F.col("words")).alias("before"), "length", "total",
    )
    return stored(empty.unionByName(heads).unionByName(rests), "members")


def _digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """SHA-256 of the pieces of each node, which follow each other; only one piece is held at a time."""
    node, state = None, None

    def done():
        return pa.RecordBatch.from_arrays([*[pa.array([x], pa.int64()) for x in node], pa.array([state.hexdigest()])], NODE + ["ends_sha256"])

    for batch in batches:
        for *key, piece in zip(*[c.to_pylist() for c in batch.columns]):
            if key == node:
                state.update(b"," + piece.encode())
            else:
                if node is not None:
                    yield done()
                node, state = key, hashlib.sha256(piece.encode())
    if node is not None:
        yield done()


FINGERPRINT = [f"f{k}" for k in range(len(PRIMES))]
NODE = ["depth", *FINGERPRINT]


def _ends(members: DataFrame) -> DataFrame:
    """Digest of the ids of the conversations that end at a node, in ascending order and joined by commas.

    Ids are joined in ranges first; a node's pieces then pass one after the other.
    """
    ended = members.where("depth = length").groupBy(*NODE, F.floor(F.col("conv") / ID_RANGE).alias("range"))
    pieces = ended.agg(F.array_join(F.sort_array(F.collect_list("conv")).cast("array<string>"), ",").alias("piece"))
    ordered = pieces.repartition(*NODE).sortWithinPartitions(*NODE, "range").select(*NODE, "piece")
    return ordered.mapInArrow(_digests, ", ".join(f"{c} long" for c in NODE) + ", ends_sha256 string")


def conversation_trie(turns: DataFrame, forks: DataFrame) -> DataFrame:
    """One row per distinct prefix of the forked conversations.

    ``turns`` has conv_id, turn, role and text; ``forks`` has one row (conv_id, base_id,
    head) for each conversation to build: the first ``head`` turns of ``base_id`` (all if
    fewer, none if it has none), then its own turns after its first ``head``. Turns are in
    the order of turn (null first), role and text; null role and text are empty. Repeated
    turns all count. Turns without conv_id are left out. Other columns are ignored.

    Returns conv_id (smallest member: a conversation that starts with the prefix), depth,
    parent_conv_id (that of the prefix one turn shorter; null for the empty prefix), n_convs
    (members), n_children, n_leaves (childless nodes from here on), saved_tokens (words that
    need no second computation if the subtree's shared turns are computed once) and
    ends_sha256 (of the ids of the conversations that end here). No forks give no rows.
    """
    role, text = F.coalesce("role", F.lit("")), F.coalesce("text", F.lit(""))
    texts = turns.where("conv_id is not null").select(F.col("conv_id").cast("long").alias("conv"), "turn", role.alias("role"), text.alias("text"))
    ref = F.unhex(F.sha2(F.concat_ws(":", F.length("role"), "role", "text"), 256))
    placed = texts.orderBy("conv", F.asc_nulls_first("turn"), "role", "text").select(
        "conv", F.monotonically_increasing_id().alias("at"), ref.alias("ref"), F.regexp_count("text", F.lit(WORD)).cast("long").alias("words")
    )
    # The upper bits of the running id number the sorted parts.
    placed = stored(placed.withColumn("part", F.shiftright("at", 33)), "turns")
    built = forks.select(F.col("conv_id").cast("long").alias("conv"), F.col("base_id").cast("long").alias("base"), F.col("head").cast("long").alias("head"))

    salt = 0
    while True:
        members = _members(_summed_turns(placed, salt), built)
        parents = [f"p{k}" for k in range(len(PRIMES))]
        nodes = members.groupBy(*NODE, *parents, "ref").agg(
            F.min("conv").alias("owner"), F.count(F.lit(1)).alias("n_convs"), F.count_if(F.col("depth") == F.col("length")).alias("n_ends"), F.min("before").alias("before")
        )
        nodes = stored(nodes, "nodes")
        if nodes.groupBy(*NODE).count().where("count > 1").isEmpty():
            break
        salt += len(PRIMES)

    owned = nodes.groupBy("owner").agg(F.min(F.struct("depth", "before")).alias("top"), F.max(F.col("n_ends") == F.col("n_convs")).alias("leaf"))
    owned = owned.select(F.col("owner").alias("conv"), F.col("top.depth").alias("top"), F.col("top.before").alias("top_before"), F.col("leaf").cast("long").alias("leaf"))
    m = members.join(owned, "conv", "left")
    owns = F.coalesce(F.col("top") <= F.col("depth"), F.lit(False))
    left_once = F.when(owns, F.col("total") - F.col("before")).otherwise(F.coalesce(F.col("total") - F.col("top_before"), F.lit(0)))
    sums = m.groupBy(*NODE).agg(
        F.count_if((F.col("top") == F.col("depth") + 1) | (owns & (F.col("length") > F.col("depth")))).alias("n_children"),
        F.coalesce(F.sum("leaf"), F.lit(0)).alias("n_leaves"),
        F.sum(F.col("total") - F.col("before") - left_once).alias("saved_tokens"),
    )
    above = nodes.select((F.col("depth") + 1).alias("depth"), *[F.col(f).alias(p) for f, p in zip(FINGERPRINT, parents)], F.col("owner").alias("parent_conv_id"))
    found = nodes.join(sums, NODE).join(_ends(members), NODE, "left").join(above, ["depth", *parents], "left")
    return found.select(
        F.col("owner").alias("conv_id"), "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens",
        F.coalesce("ends_sha256", F.sha2(F.lit("").cast("binary"), 256)).alias("ends_sha256"),
    )
