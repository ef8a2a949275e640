"""The prefix tree of chat conversations: which openings they share, and what sharing them saves.

1. Turns are numbered and their prefixes hashed over partitions, so one conversation may hold any
   share of all turns.
2. Of each conversation's path only the stops are kept: prefixes where conversations part or end.
   A path of k stops needs others with about k * k / 2 turns, so even the longest path stays short.
3. Paths are sorted. Each one and its neighbour have a longest common prefix, an edge. Every task
   takes its edges by descending depth, and each union of two components makes a branching node.
4. The forests of the tasks are merged node by node. A task also gets the path before its first,
   so that no edge across a boundary is missing.
5. Each node stands for the run of prefixes above it that have the same conversations.
"""

from __future__ import annotations

import hashlib
from bisect import bisect_left
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

ROOT = "0" * 32
WORD = r"[^\x20\x09-\x0D]+"
NO_ENDS = hashlib.sha256().hexdigest()


def _running(rows: DataFrame, how: dict[str, Callable]) -> DataFrame:
    """Running totals of columns along each conversation.

    A task sums up the part of a conversation that lies in one partition, after a row that carries
    the totals of the parts before it.
    """
    totals = rows.groupBy("conv_id", "part").agg(*[f(c).alias(c) for c, f in how.items()])
    before = Window.partitionBy("conv_id").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    carried = totals.select("conv_id", "part", F.lit(-1).cast("bigint").alias("row"), *[f(c).over(before).alias(c) for c, f in how.items()])
    carried = carried.where(F.coalesce(*how).isNotNull())
    here = Window.partitionBy("conv_id", "part").orderBy("row").rowsBetween(Window.unboundedPreceding, 0)
    every = rows.unionByName(carried, allowMissingColumns=True)
    return every.withColumns({c: f(c).over(here) for c, f in how.items()}).where("row >= 0")


def number_turns(turns: DataFrame) -> DataFrame:
    """All rows with a ``conv_id``, and as ``depth`` their place in the conversation, from 1.

    Turns are ordered by ``turn``, null first; equal ones in an order that depends on their content
    alone. Also returns the partition and row that give this order.
    """
    others = [c for c in turns.columns if c not in ("conv_id", "turn")]
    order = [F.col("conv_id"), F.col("turn").asc_nulls_first(), F.xxhash64(*others)]
    placed = turns.where("conv_id IS NOT NULL").repartitionByRange(*order).sortWithinPartitions(*order)
    placed = placed.select(F.spark_partition_id().alias("part"), F.monotonically_increasing_id().alias("row"), "*").checkpoint()
    return _running(placed.withColumn("depth", F.lit(1).cast("bigint")), {"depth": F.sum})


def _hex(*columns: str) -> F.Column:
    return F.concat(*[F.lpad(F.hex(c), 16, "0") for c in columns])


def _prefixes(turns: DataFrame, ids: DataFrame | None) -> DataFrame:
    """``(conv_id, depth, node, above, words, words_above)`` for each prefix, the empty one included.

    ``node`` identifies the turns read so far by a 128-bit hash, ``words`` counts theirs.
    """
    role, text = (F.coalesce(c, F.lit("")) for c in ("role", "text"))
    hashed = turns.select(
        "conv_id", "turn", F.xxhash64(role, text).alias("x"), F.xxhash64(F.lit("y"), role, text).alias("y"),
        F.regexp_count(text, F.lit(WORD)).cast("bigint").alias("own_words"),
    )
    placed = number_turns(hashed).withColumns({"x": F.xxhash64("depth", "x"), "y": F.xxhash64("depth", "y")})
    placed = placed.withColumns({"a": F.col("x"), "b": F.col("y"), "words": F.col("own_words")})
    placed = _running(placed, {"a": F.bit_xor, "b": F.bit_xor, "words": F.sum})
    placed = placed.withColumns({"x": F.col("a").bitwiseXOR(F.col("x")), "y": F.col("b").bitwiseXOR(F.col("y"))})
    every = turns.select("conv_id").union(ids.select("conv_id")) if ids else turns.select("conv_id")
    start = every.where("conv_id IS NOT NULL").distinct()
    nothing = F.lit(0).cast("bigint")
    return placed.select(
        "conv_id", "depth", _hex("a", "b").alias("node"), _hex("x", "y").alias("above"), "words", (F.col("words") - F.col("own_words")).alias("words_above")
    ).union(start.select("conv_id", nothing, F.lit(ROOT), F.lit(None).cast("string"), nothing, nothing)).checkpoint()


class _Forest:
    """Components of neighbouring paths; ``level`` is the stop of its paths that a component has reached."""

    def __init__(self, items: list[dict]):
        self.items = items
        self.up = list(range(len(items)))
        self.level = [len(i["path"]) - 1 for i in items]
        self.n = [i["n"] for i in items]
        self.least = [i["conv_id"] for i in items]
        self.leaves = [int(i["n"] > 0 and i["path"][-1]["n_children"] == 0) for i in items]
        self.saved = [max(i["n"] - 1, 0) * i["path"][-1]["words"] for i in items]

    def find(self, i: int) -> int:
        while self.up[i] != i:
            self.up[i] = i = self.up[self.up[i]]
        return i

    def node(self, c: int) -> dict:
        path, level = self.items[c]["path"], self.level[c]
        top = path[level - 1] if level else {"depth": -1, "node": None}
        return path[level] | {
            "top": top["depth"], "above": top["node"], "conv_id": self.least[c], "n_convs": self.n[c], "n_leaves": self.leaves[c], "saved": self.saved[c],
        }

    def raise_to(self, c: int, level: int) -> Iterator[dict]:
        """Give out the component's nodes below ``level``, where it will grow.

        There is more than one only where paths of another task part in between.
        """
        while self.level[c] > level:
            if self.n[c]:
                yield self.node(c)
            self.level[c] -= 1

    def nodes(self) -> Iterator[dict]:
        edges = []
        for i in range(1, len(self.items)):
            one, two = self.items[i - 1]["path"], self.items[i]["path"]
            shared = next((k for k, (p, q) in enumerate(zip(one, two, strict=False)) if p["node"] != q["node"]), min(len(one), len(two)))
            edges.append((two[shared - 1]["depth"], i, shared - 1))
        for _, i, level in sorted(edges, reverse=True):
            a, b = self.find(i - 1), self.find(i)
            yield from self.raise_to(a, level)
            yield from self.raise_to(b, level)
            self.up[b] = a
            self.n[a] += self.n[b]
            self.least[a] = min((x for x in (self.least[a], self.least[b]) if x is not None))
            self.leaves[a] += self.leaves[b]
            self.saved[a] += self.saved[b] + self.items[i]["path"][level]["words"]
        yield from self.raise_to(self.find(0), -1)


NODE = pa.schema([
    ("node", pa.string()), ("above", pa.string()), ("depth", pa.int64()), ("top", pa.int64()), ("n_children", pa.int64()),
    ("conv_id", pa.int64()), ("n_convs", pa.int64()), ("n_leaves", pa.int64()), ("saved", pa.int64()),
])
NODE_DDL = "node string, above string, depth bigint, top bigint, n_children bigint, conv_id bigint, n_convs bigint, n_leaves bigint, saved bigint"


def _merge_paths(last_paths: dict[int, list[dict]]) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Nodes of one partition's sorted paths; ``last_paths`` has the last path of every partition."""
    parts = sorted(last_paths)

    def merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        items = [row for batch in batches for row in batch.to_pylist()]
        if not items:
            return
        before = bisect_left(parts, items[0]["part"])
        if before:
            items.insert(0, {"path": last_paths[parts[before - 1]], "conv_id": None, "n": 0})
        held = []
        for node in _Forest(items).nodes():
            held.append({name: node[name] for name in NODE.names})
            if len(held) == 10_000:
                yield pa.RecordBatch.from_pylist(held, NODE)
                held = []
        yield pa.RecordBatch.from_pylist(held, NODE)

    return merge


def _stops(prefixes: DataFrame) -> DataFrame:
    """``(node, n_children)`` of prefixes where conversations part or end; the rest only lead on."""
    nodes = prefixes.groupBy("node").agg(F.count("*").alias("n"), F.first("above").alias("above"))
    below = nodes.groupBy(F.col("above").alias("node")).agg(F.count("*").alias("n_children"), F.max("n").alias("most"))
    ends = F.coalesce("most", F.lit(0)) < F.col("n")
    return nodes.join(below, "node", "left").where(ends).select("node", F.coalesce("n_children", F.lit(0)).cast("bigint").alias("n_children")).checkpoint()


def _branching_nodes(prefixes: DataFrame, sequences: DataFrame) -> DataFrame:
    stop = F.struct("depth", "node", "words", "n_children")
    paths = prefixes.join(_stops(prefixes), "node").groupBy("conv_id").agg(F.sort_array(F.collect_list(stop)).alias("path"))
    paths = paths.join(sequences.select("conv_id", "n"), "conv_id").repartitionByRange("path").sortWithinPartitions("path")
    paths = paths.select(F.spark_partition_id().alias("part"), "conv_id", "n", "path").checkpoint()
    last_paths = {r["part"]: [s.asDict() for s in r["path"]] for r in paths.groupBy("part").agg(F.max("path").alias("path")).collect()}
    return paths.mapInArrow(_merge_paths(last_paths), NODE_DDL).groupBy("node").agg(
        *[F.first(c).alias(c) for c in ("above", "depth", "top", "n_children")], F.min("conv_id").alias("conv_id"),
        *[F.sum(c).alias(c) for c in ("n_convs", "n_leaves", "saved")],
    )


def _hash_ids(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """SHA-256 of the joined ids of each node, from rows sorted by node and id."""
    node, digest = None, None
    for batch in batches:
        done = []
        for own, conv in zip(batch.column("node").to_pylist(), batch.column("conv_id").to_pylist(), strict=True):
            if own == node:
                digest.update(b",%d" % conv)
                continue
            if node:
                done.append((node, digest.hexdigest()))
            node, digest = own, hashlib.sha256(b"%d" % conv)
        yield pa.record_batch({"node": pa.array([d[0] for d in done], pa.string()), "ends": pa.array([d[1] for d in done], pa.string())})
    if node:
        yield pa.record_batch({"node": [node], "ends": [digest.hexdigest()]})


def prefix_trie(turns: DataFrame, ids: DataFrame | None = None) -> DataFrame:
    """One row per distinct sequence of first turns in ``(conv_id, turn, role, text)``.

    ``conv_id`` is the smallest conversation that starts with the sequence and ``depth`` its number
    of turns, from 0. ``parent_conv_id`` is the same of the sequence without its last turn.
    ``n_convs`` counts conversations, ``n_children`` sequences with one turn more, ``n_leaves``
    sequences at or below this one that nobody continues. ``saved_tokens`` sums, over the same part
    of the tree, the words that need not be read again if each sequence is read once.
    ``ends_sha256`` digests the ids of the conversations that end here.

    A null role or text counts as empty; rows without ``conv_id`` are ignored, as are extra columns.
    ``ids`` may name more conversations, for those without turns. Without any conversation the
    result is empty.
    """
    prefixes = _prefixes(turns, ids)
    ends = prefixes.groupBy("conv_id").agg(F.max_by("node", "depth").alias("node"))
    sequences = ends.groupBy("node").agg(F.min("conv_id").alias("conv_id"), F.count("*").alias("n")).checkpoint()
    different = prefixes.join(sequences.select("conv_id"), "conv_id", "semi")
    nodes = _branching_nodes(different, sequences).checkpoint()
    digests = ends.repartition("node").sortWithinPartitions("node", "conv_id").mapInArrow(_hash_ids, "node string, ends string")
    above = nodes.select(F.col("node").alias("above"), F.col("conv_id").alias("conv_above"))
    nodes = nodes.join(above, "above", "left").join(digests, "node", "left").withColumnRenamed("depth", "last").drop("node", "above")

    at_last = F.col("depth") == F.col("last")
    return different.join(nodes, "conv_id").where("top < depth AND depth <= last").select(
        "conv_id", "depth",
        F.when(F.col("depth") == F.col("top") + 1, F.col("conv_above")).otherwise(F.col("conv_id")).alias("parent_conv_id"),
        "n_convs", F.when(at_last, F.col("n_children")).otherwise(1).cast("bigint").alias("n_children"), "n_leaves",
        (F.col("saved") - (F.col("n_convs") - 1) * F.col("words_above")).alias("saved_tokens"),
        F.when(at_last & F.col("ends").isNotNull(), F.col("ends")).otherwise(NO_ENDS).alias("ends_sha256"),
    )
