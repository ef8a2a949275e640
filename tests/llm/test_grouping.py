"""Similar fingerprints, spelling variants and conversation tries against brute force, on made-up rows."""

from __future__ import annotations

import collections
import hashlib
import random
import re

import numpy as np
import pytest
from pyspark.sql import functions as F

from cinelake.llm import conversation_trie, similar_fingerprints, spelling_variants

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def words(text: str | None) -> list[str]:
    return WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def groups(n: int, linked) -> list[int]:
    """Component of each of ``n`` items, named by its first, when ``linked(i, j)`` tells links."""
    of = list(range(n))
    for i in range(n):
        for j in range(i):
            if of[i] != of[j] and linked(i, j):
                old, new = max(of[i], of[j]), min(of[i], of[j])
                of = [new if g == old else g for g in of]
    return of


# --- similar fingerprints


@pytest.fixture(scope="module")
def copied() -> list[tuple]:
    """Texts with edited copies, and null, empty, short, long and repeated ones."""
    r = random.Random(5)
    rows = []
    for i in range(40):
        own = ["".join(r.choices("abcdé", k=r.randint(1, 6))) for _ in range(r.choice([5, 60, 300]))]
        rows.append((100 * i + 50, " ".join(own)))
        for k in range(i % 5):
            own[r.randrange(len(own))] = "edited"
            rows.append((100 * i + k, "\n\t".join(own).upper()))
    odd = [None, "", " \r\n", "one", "ONE", "a b c", "a b c d", "a b c d e", "\x0b\x0cÀÉ\x1fx"]
    return [*rows, *((9000 + i, t) for i, t in enumerate(odd)), rows[0], (9100, "long text " * 40000)]


def test_blocks_of_fingerprints_are_not_broadcast(spark):
    few = spark.range(100).select(F.xxhash64("id").alias("print"))
    plan = similar_fingerprints.close_fingerprints(few)._jdf.queryExecution().executedPlan().toString()
    assert "MapInArrow" in plan and "BroadcastExchange" not in plan


def test_fingerprints_and_groups_match_brute_force(spark, copied):
    runs = []
    for row, (_, text) in enumerate(copied):
        w = words(text)
        runs += [(row, " ".join(w[i : i + 4])) for i in range(max(len(w) - 3, 1))] if w else []
    hashed = spark.createDataFrame(runs, "row int, run string").select("row", F.xxhash64("run").alias("h"))
    votes = hashed.groupBy("row").agg(F.count("*"), *[F.sum(F.shiftright("h", i).bitwiseAND(1)) for i in range(64)])
    prints = collections.Counter({r[0]: sum(1 << i for i in range(64) if 2 * r[i + 2] > r[1]) for r in votes.collect()})
    of = groups(len(copied), lambda i, j: (prints[i] ^ prints[j]).bit_count() <= 4)
    least = {g: min(copied[i][0] for i in range(len(copied)) if of[i] == g) for g in set(of)}
    expected = sorted((i, f"{prints[row]:016x}", least[of[row]]) for row, (i, _) in enumerate(copied))
    docs = spark.createDataFrame(copied, "doc_id bigint, text string").withColumn("print", F.lit("other")).withColumn("fingerprint", F.lit(1))
    assert sorted(map(tuple, similar_fingerprints.similar_documents(docs).collect())) == expected


@pytest.mark.parametrize("part", [1 << 15, 7])
def test_links_connect_all_close_fingerprints(spark, monkeypatch, part):
    monkeypatch.setattr(similar_fingerprints, "BLOCK_PART", part)
    r = random.Random(8)
    prints = []
    for _ in range(12):
        own = r.getrandbits(64)
        for _ in range(25):
            prints.append(own)
            for bit in r.sample(range(64), r.randint(1, 6)):
                own ^= 1 << bit
    prints = sorted(set(prints))
    of = groups(len(prints), lambda i, j: (prints[i] ^ prints[j]).bit_count() <= 4)
    signed = np.array(prints, np.uint64).view(np.int64).tolist()
    links = [tuple(x) for x in similar_fingerprints.close_fingerprints(spark.createDataFrame([(p,) for p in signed], "print bigint")).collect()]
    assert all(((u ^ v) & (2**64 - 1)).bit_count() <= 4 for u, v in links)
    direct = {frozenset(x) for x in links}
    assert groups(len(prints), lambda i, j: frozenset((signed[i], signed[j])) in direct) == of


def test_fingerprints_of_no_documents(spark):
    none = spark.createDataFrame([], "doc_id bigint, text string")
    assert similar_fingerprints.similar_documents(none).count() == 0


# --- spelling variants


def one_edit(u: str, v: str) -> bool:
    if len(u) < len(v):
        u, v = v, u
    at = next((i for i in range(len(v)) if u[i] != v[i]), len(v))
    return u != v and (u[at + 1 :] == v[at + 1 :] if len(u) == len(v) else u[at + 1 :] == v[at:])


def test_one_edit_pairs_match_brute_force():
    r = random.Random(1)
    for _ in range(60):
        own = sorted({"".join(r.choices("abc", k=r.randint(0, 6))) for _ in range(40)})
        found = list(spelling_variants.one_edit_pairs(own))
        assert len(found) == len(set(found))
        assert {frozenset(p) for p in found} == {frozenset((u, v)) for u in own for v in own if one_edit(u, v)}


def test_acceptor_is_minimal():
    acceptor = spelling_variants.Acceptor(["walked", "talked", "walks", "talks"])
    assert len(acceptor.arcs) == 7  # start, after w or t, a, l, k, e, and one end


def test_variants_match_brute_force(spark):
    r = random.Random(2)
    base = ["".join(r.choices("abcdé", k=r.randint(4, 9))) for _ in range(60)]
    texts = [None, "", "1 2 3", "x" * 30000 + " " + "x" * 30001]
    texts += [texts[-1]] * 3 + ["misspeld " * 3 + "mispeld " * 7 + "mispel " * 20]
    for _ in range(150):
        own = []
        for w in r.choices(base, k=40, weights=range(1, 61)):
            if r.random() < 0.3:
                at = r.randrange(len(w))
                w = w[:at] + r.choice(["", "a", "b" + w[at]]) + w[at + 1 :]
            own.append(w.title() if w.isascii() else w)
        texts.append(r.choice([" ", "-", "ŷ"]).join(own))
    counts = collections.Counter()
    for t in texts:
        counts.update(re.findall("[a-zÀ-ÿ]+", re.sub("[A-Z]", lambda m: m[0].lower(), t or "")))
    counts = {w: n for w, n in counts.items() if len(w) >= 5 and n >= 3}
    forms, expected = {}, []
    for w, n in counts.items():
        near = [v for v in counts if abs(len(v) - len(w)) < 2 and one_edit(w, v)]
        best = min(near, key=lambda v: (-counts[v], v), default=None)
        forms[w] = (best if best and counts[best] >= 2 * n else None, len(near))
    for w, (form, n_near) in forms.items():
        root = w
        while forms[root][0]:
            root = forms[root][0]
        expected.append((w, form, root, counts[w], n_near, counts.get(form)))
    assert sum(e[2] not in (e[0], e[1]) for e in expected) > 0
    found = spelling_variants.spelling_variants(spark.createDataFrame([(t, "x") for t in texts], "text string, word string"))
    assert sorted(map(tuple, found.collect())) == sorted(expected)


def test_no_words_have_no_variants(spark):
    for rows in ([], [(None,), ("few words",)]):
        assert spelling_variants.spelling_variants(spark.createDataFrame(rows, "text string")).count() == 0


# --- conversation tries


def trie_rows(chats: dict[int, list[tuple]]) -> list[tuple]:
    members = collections.defaultdict(list)
    for c, turns in sorted(chats.items()):
        for d in range(len(turns) + 1):
            members[tuple(turns[:d])].append(c)
    children = collections.Counter(s[:-1] for s in members if s)
    leaves, saved = collections.Counter(), collections.Counter()
    for s, own in members.items():
        for d in range(len(s) + 1):
            leaves[s[:d]] += not children[s]
            saved[s[:d]] += (len(own) - 1) * len(WORD.findall(s[-1][1])) if s else 0
    rows = []
    for s, own in members.items():
        ends = ",".join(str(c) for c in own if len(chats[c]) == len(s))
        above = members[s[:-1]][0] if s else None
        rows.append((own[0], len(s), above, len(own), children[s], leaves[s], saved[s], hashlib.sha256(ends.encode()).hexdigest()))
    return sorted(rows, key=lambda r: r[:2])


@pytest.mark.parametrize("partitions", ["1", "8", "40"])
def test_trie_matches_brute_force(spark, partitions):
    r = random.Random(4)
    # made-up turns
    said = [("user", "tell me more"), ("assistant", "no"), ("", ""), ("user", "a  longer\tquestion of six words")]
    chats = {c: r.choices(said, weights=[6, 2, 1, 1], k=r.choice([0, 1, 2, 3, 5, 9])) for c in range(-5, 150)}
    chats |= {c: [said[0]] * (c - 200) for c in range(200, 230)} | {300: said * 100, 301: said * 100, 302: said * 99}
    rows = [(c, i - 1 if i else None, role or None, text or None, 7) for c, turns in chats.items() for i, (role, text) in enumerate(turns)]
    r.shuffle(rows)
    turns = spark.createDataFrame([*rows, (None, 0, "user", "lost", 7)], "conv_id bigint, turn bigint, role string, text string, depth int")
    ids = spark.createDataFrame([(c,) for c in chats], "conv_id bigint")
    before = {k: spark.conf.get(k) for k in ("spark.sql.shuffle.partitions", "spark.sql.adaptive.coalescePartitions.enabled")}
    spark.conf.set("spark.sql.shuffle.partitions", partitions)
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        found = sorted(map(tuple, conversation_trie.prefix_trie(turns, ids).collect()), key=lambda x: x[:2])
    finally:
        for k, v in before.items():
            spark.conf.set(k, v)
    assert found == trie_rows(chats)


def test_trie_of_nothing_and_of_one_silent_conversation(spark):
    none = spark.createDataFrame([], "conv_id bigint, turn bigint, role string, text string")
    assert conversation_trie.prefix_trie(none).count() == 0
    silent = conversation_trie.prefix_trie(none, spark.createDataFrame([(7,)], "conv_id bigint")).collect()
    assert [tuple(s) for s in silent] == trie_rows({7: []})
