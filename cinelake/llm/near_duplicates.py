"""Groups of documents whose sets of word shingles are at least 80 % alike (Jaccard).

1. Each text becomes its set of distinct five-word shingles, and equal sets one node.
2. Nodes that agree in one of 64 groups of six minimum hashes are put in one block. Of the pairs
   that are 80 % alike, fewer than 1 in 10^8 never agree; the chance is as that of a hash collision.
3. In each block, two signature trees are walked against each other: a node holds the combined
   token bitmap, the range of set sizes and the largest bitmap slack of the texts below it, and a
   pair of nodes is dropped when no two of their texts can share enough. What is left is compared
   exactly, unless both texts are linked already.
4. Links become components, named by their smallest document id.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cinelake.llm.components import connected_components
from cinelake.llm.words import hash_words, in_slices, mix, window_hashes
from cinelake.session import run_dir

SHINGLE = 5
BANDS, ROWS = 64, 6
BITMAP_BITS = 4096
FANOUT = 8
BLOCK_DOCS = 4096
BROADCAST_NODES = 5_000_000

_rng = np.random.Generator(np.random.PCG64(7))
_FLIP = _rng.integers(0, 2**32, BANDS * ROWS, dtype=np.uint32)
_TIMES = _rng.integers(0, 2**32, BANDS * ROWS, dtype=np.uint32) | np.uint32(1)


def shingle_sets(texts: pa.Array) -> Iterator[np.ndarray]:
    """Sorted distinct shingle hashes of each text; a shorter text is one shingle, none if wordless."""
    words, at = hash_words(texts)
    for begin, end in zip(at[:-1], at[1:], strict=True):
        own = words[begin:end]
        yield np.unique(window_hashes(own, min(SHINGLE, max(len(own), 1))))


def band_keys(tokens: np.ndarray) -> np.ndarray:
    """One key per band from the set's minimum hashes under the band's permutations."""
    narrow = (tokens >> np.uint64(32)).astype(np.uint32)
    lowest = np.full(BANDS * ROWS, 2**32 - 1, np.uint32)
    for begin in range(0, len(narrow), 512):
        part = (narrow[None, begin : begin + 512] ^ _FLIP[:, None]) * _TIMES[:, None]
        np.minimum(lowest, part.min(axis=1), out=lowest)
    rows = lowest.reshape(BANDS, ROWS).astype(np.uint64)
    key = np.arange(BANDS, dtype=np.uint64)
    for i in range(ROWS):
        key = mix(key * np.uint64(0x9E3779B97F4A7C15) + rows[:, i])
    return key.view(np.int64)


def _set_id(tokens: np.ndarray) -> int:
    return int(mix(np.array([mix(tokens ^ np.uint64(0x5BD1E995)).sum() + np.uint64(len(tokens))]))[0].view(np.int64))


def _signatures(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in in_slices(batches):
        sets = list(shingle_sets(batch.column("text")))
        yield pa.RecordBatch.from_arrays(
            [
                batch.column("id"),
                pa.array([len(s) for s in sets], pa.int64()),
                pa.array([_set_id(s) if len(s) else None for s in sets], pa.int64()),
                pa.array([band_keys(s) if len(s) else None for s in sets], pa.list_(pa.int64())),
            ],
            ["id", "n_shingles", "node", "bands"],
        )


def _token_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in in_slices(batches):
        sets = [s for s in shingle_sets(batch.column("text")) if len(s)]
        yield pa.record_batch({
            "node": pa.array([_set_id(s) for s in sets], pa.int64()),
            "tokens": pa.array([s.view(np.uint8).reshape(-1, 8)[:, 2:].tobytes() for s in sets], pa.binary()),
        })


def _unpack(tokens: bytes) -> np.ndarray:
    """Hashes from their six upper bytes."""
    wide = np.zeros((len(tokens) // 6, 8), np.uint8)
    wide[:, 2:] = np.frombuffer(tokens, np.uint8).reshape(-1, 6)
    return wide.view(np.uint64)[:, 0]


def alike(a: np.ndarray, b: np.ndarray) -> bool:
    both = len(a) + len(b) - len(np.union1d(a, b))
    return 100 * both >= 80 * (len(a) + len(b) - both)


class SignatureTree:
    """Levels of nodes over sets of tokens, the sets themselves first."""

    def __init__(self, sets: list[np.ndarray]):
        order = sorted(range(len(sets)), key=lambda i: tuple(sets[i][:4]))
        self.order = np.array(order)
        bitmaps = np.zeros((len(sets), BITMAP_BITS // 8), np.uint8)
        for row, i in enumerate(order):
            bits = np.zeros(BITMAP_BITS, np.uint8)
            bits[(sets[i] >> np.uint64(20)) % np.uint64(BITMAP_BITS)] = 1
            bitmaps[row] = np.packbits(bits)
        maps = bitmaps.view(np.uint64)
        size = np.array([len(sets[i]) for i in order])
        slack = size - np.bitwise_count(maps).sum(axis=1, dtype=np.int64)
        self.levels = [(maps, size, size, slack)]
        while len(self.levels[-1][0]) > 1:
            maps, low, high, slack = self.levels[-1]
            at = np.arange(0, len(maps), FANOUT)
            self.levels.append((
                np.bitwise_or.reduceat(maps, at), np.minimum.reduceat(low, at),
                np.maximum.reduceat(high, at), np.maximum.reduceat(slack, at),
            ))


def _possible(a: tuple, b: tuple, i: np.ndarray, j: np.ndarray) -> np.ndarray:
    """Whether some set below node i of one level and j of the other could be 80 % alike."""
    out = np.zeros(len(i), bool)
    for at in range(0, len(i), 1 << 15):
        p, q = i[at : at + (1 << 15)], j[at : at + (1 << 15)]
        shared = np.bitwise_count(a[0][p] & b[0][q]).sum(axis=1, dtype=np.int64) + np.minimum(a[3][p], b[3][q])
        shared = np.minimum(shared, np.minimum(a[2][p], b[2][q]))
        out[at : at + (1 << 15)] = (180 * shared >= 80 * (a[1][p] + b[1][q])) & (100 * a[2][p] >= 80 * b[1][q]) & (100 * b[2][q] >= 80 * a[1][p])
    return out


def _walk(a: SignatureTree, b: SignatureTree, level: int, i: np.ndarray, j: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Pairs of sets that may be alike below the given pairs of nodes, depth first in portions."""
    la, lb = min(level, len(a.levels) - 1), min(level, len(b.levels) - 1)
    if a is b:
        i, j = i[i <= j], j[i <= j]
    keep = _possible(a.levels[la], b.levels[lb], i, j)
    i, j = i[keep], j[keep]
    if level == 0:
        yield i, j
        return
    for at in range(0, len(i), 4096):
        p, q = i[at : at + 4096], j[at : at + 4096]
        if la == level:
            p, q = np.add.outer(p * FANOUT, np.arange(FANOUT)).ravel(), np.repeat(q, FANOUT)
            inside = p < len(a.levels[la - 1][0])
            p, q = p[inside], q[inside]
        if lb == level:
            q, p = np.add.outer(q * FANOUT, np.arange(FANOUT)).ravel(), np.repeat(p, FANOUT)
            inside = q < len(b.levels[lb - 1][0])
            p, q = p[inside], q[inside]
        yield from _walk(a, b, level - 1, p, q)


def links(left: list[np.ndarray], right: list[np.ndarray] | None = None) -> list[tuple[int, int]]:
    """Links that connect all sets at least 80 % alike: within one list, or between two.

    Indexes of the second list follow those of the first. Pairs that earlier links connect already
    are left out, so there are fewer links than sets.
    """
    sets = left + (right or [])
    parent = list(range(len(sets)))

    def root(x: int) -> int:
        while parent[x] != x:
            parent[x] = x = parent[parent[x]]
        return x

    a = SignatureTree(left)
    b = a if right is None else SignatureTree(right)
    shift = 0 if right is None else len(left)
    found = []
    top = max(len(a.levels), len(b.levels)) - 1
    for i, j in _walk(a, b, top, np.zeros(1, np.int64), np.zeros(1, np.int64)):
        for x, y in zip(a.order[i].tolist(), (b.order[j] + shift).tolist(), strict=True):
            p, q = root(x), root(y)
            if p != q and alike(sets[x], sets[y]):
                parent[max(p, q)] = min(p, q)
                found.append((x, y))
    return found


def _link_block(key: tuple, rows: pd.DataFrame) -> pd.DataFrame:
    _, first, second = key
    own = rows["part"].to_numpy() == first
    rows = pd.concat([rows[own], rows[~own]])
    sets = [_unpack(t) for t in rows["tokens"]]
    n = int(own.sum())
    pairs = links(sets) if first == second else links(sets[:n], sets[n:]) if 0 < n < len(sets) else []
    nodes = rows["node"].to_numpy()
    return pd.DataFrame([(nodes[x], nodes[y]) for x, y in pairs], columns=["u", "v"], dtype="int64")


def near_duplicate_groups(docs: DataFrame, id: str = "doc_id", text: str = "text") -> DataFrame:
    """``(id, n_shingles, component_id)`` for each row of ``docs``.

    Words are runs without white space, with A-Z read as a-z. A text without words (or null) is
    linked with nothing. Repeated rows come back as often as they came; a component of rows whose
    ids are all null has no id. Blocks of more than ``BLOCK_DOCS`` texts are cut into parts, and
    every two parts are compared in a task of their own.
    """
    spark = docs.sparkSession
    texts = docs.select(F.col(id).alias("id"), F.col(text).alias("text"))
    path = run_dir(spark, "shingles")
    kind = texts.schema["id"].dataType.simpleString()
    signed = f"id {kind}, n_shingles bigint, node bigint, bands array<bigint>"
    texts.mapInArrow(_signatures, signed).write.parquet(path)
    rows = spark.read.parquet(path)

    banded = rows.where("node IS NOT NULL").select("node", F.explode("bands").alias("band"))
    shared = banded.groupBy("band").agg(F.min("node").alias("u"), F.max("node").alias("last")).where("u < last")
    blocks = connected_components(banded.join(shared, "band").where("node <> u").select("u", F.col("node").alias("v")))

    parts = blocks.groupBy("component").agg(F.ceil(F.count("*") / BLOCK_DOCS).cast("int").alias("parts"))
    members = blocks.join(parts, "component").withColumn("part", F.pmod(F.xxhash64("node"), "parts").cast("int"))
    members = members.checkpoint()
    if members.count() <= BROADCAST_NODES:
        members = F.broadcast(members)
    tokens = texts.mapInArrow(_token_rows, "node bigint, tokens binary").join(members, "node").dropDuplicates(["node"])
    pairs = tokens.withColumn("other", F.explode(F.sequence(F.lit(0), F.col("parts") - 1))).select(
        "component", "node", "tokens", "part", F.least("part", "other").alias("first"), F.greatest("part", "other").alias("second")
    )
    found = pairs.groupBy("component", "first", "second").applyInPandas(_link_block, "u bigint, v bigint")
    linked = connected_components(found)

    smallest = rows.where("node IS NOT NULL").groupBy("node").agg(F.min("id").alias("least"))
    named = smallest.join(linked, "node", "left").withColumn("component", F.coalesce("component", "node"))
    least = named.groupBy("component").agg(F.min("least").alias("component_id"))
    named = named.join(least, "component").select("node", "component_id")
    return rows.join(named, "node", "left").select(
        F.col("id").alias(id), "n_shingles", F.when(F.col("node").isNull(), F.col("id")).otherwise(F.col("component_id")).alias("component_id")
    )


def keep_one_of_each(docs: DataFrame) -> DataFrame:
    """One row of ``docs`` from each group of near duplicates, and every row that is in none.

    Rows are told apart by ``doc_id`` and ``text`` together, so ids may repeat or be null.
    """
    keyed = docs.withColumn("_key", F.xxhash64("doc_id", "text"))
    groups = near_duplicate_groups(keyed, "_key")
    chosen = groups.where("_key = component_id").select("_key")
    return keyed.join(chosen, "_key", "semi").dropDuplicates(["_key"]).select(docs.columns)


def near_duplicate_documents(spark: SparkSession, raw_dir: str) -> DataFrame:
    """The near-duplicate group of every document."""
    return near_duplicate_groups(spark.read.parquet(f"{raw_dir}/documents.parquet"))
