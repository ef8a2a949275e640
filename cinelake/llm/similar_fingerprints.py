"""Groups of documents whose SimHash fingerprints differ in at most four of 64 bits.

1. Each text becomes one fingerprint: every run of four words votes with its hash on every bit.
2. Fingerprints are cut into seven pieces. Two that differ in at most four bits agree on three
   pieces or more, so each distinct fingerprint is put in one block for every choice of three.
3. Within a block, distances are verified. A pair is looked at only in the first block it shares,
   and a block gives fewer links than it has members, however many of them are close.
4. Links become components, named by their smallest document id.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cinelake.llm.components import connected_components
from cinelake.llm.words import in_slices
from cinelake.session import run_dir

SHINGLE = 4
SEED = 42
MAX_DISTANCE = 4
PIECES = 7
BLOCK_PART = 1 << 15

_cuts = np.linspace(0, 64, PIECES + 1).astype(int)
_PIECE = np.array([((1 << int(b - a)) - 1) << int(a) for a, b in zip(_cuts[:-1], _cuts[1:], strict=True)], np.uint64)
_CHOICES = np.array(list(combinations(range(PIECES), PIECES - MAX_DISTANCE)))
_MASKS = np.bitwise_or.reduce(_PIECE[_CHOICES], axis=1)


def fingerprint(text: str | None) -> int:
    """64 bits, each set if more than half of the text's runs of four words have it set in their hash.

    Words are runs without white space, with A-Z read as a-z. A run is hashed as its words joined by
    one space (XXH64 of UTF-8, seed 42). A text of fewer words is one run; without words it is 0.
    """
    words = (text or "").encode().lower().split()
    if not words:
        return 0
    size = min(SHINGLE, len(words))
    joined = b" ".join(words)
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1) - 1
    starts = np.concatenate([[0], ends[:-1] + 1])[: len(words) - size + 1].tolist()
    runs = map(joined.__getitem__, map(slice, starts, ends[size - 1 :].tolist()))
    hashes = np.fromiter(map(xxhash.xxh64_intdigest, runs, repeat(SEED)), np.uint64, len(starts))
    votes = np.zeros(64, np.int64)
    for at in range(0, len(hashes), 1 << 14):
        part = hashes[at : at + (1 << 14)].astype("<u8").view(np.uint8).reshape(-1, 8)
        votes += np.unpackbits(part, axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * votes > len(hashes), bitorder="little").view("<u8")[0])


def _fingerprints(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in in_slices(batches):
        prints = np.array([fingerprint(t.as_py()) for t in batch.column("text")], np.uint64)
        yield pa.record_batch({"id": batch.column("id"), "print": pa.array(prints.view(np.int64))})


def _blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Each fingerprint once for every choice of pieces, with the bits of those pieces."""
    for batch in in_slices(batches, 10_000):
        prints = batch.column("print").to_numpy().view(np.uint64)
        yield pa.record_batch({
            "choice": np.tile(np.arange(len(_MASKS), dtype=np.int32), len(prints)),
            "bits": (prints[:, None] & _MASKS).ravel().view(np.int64),
            "print": np.repeat(prints, len(_MASKS)).view(np.int64),
        })


def _close(a: np.ndarray, b: np.ndarray, choice: int) -> np.ndarray:
    """Pairs at most ``MAX_DISTANCE`` bits apart whose first shared choice of pieces is this one."""
    differing = a ^ b
    first = np.bitwise_count(differing) <= MAX_DISTANCE
    for mask in _MASKS[:choice]:
        first &= (differing & mask) != 0
    return first


def block_links(left: np.ndarray, right: np.ndarray, choice: int) -> Iterator[tuple[int, int]]:
    """Links that connect all close pairs of one block, or between two parts of it.

    A fingerprint is compared with those not reached yet, so the links form a forest.
    """
    same = left is right
    prints = left if same else np.concatenate([left, right])
    side = np.arange(len(prints)) < (0 if same else len(left))
    waiting = np.arange(len(prints))
    while len(waiting):
        reached, waiting = [waiting[0]], waiting[1:]
        while reached and len(waiting):
            x = reached.pop()
            near = _close(prints[waiting], prints[x], choice)
            if not same:
                near &= side[waiting] != side[x]
            for y in waiting[near].tolist():
                yield int(prints[x]), int(prints[y])
                reached.append(y)
            waiting = waiting[~near]


def _link_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Links of all blocks of a partition sorted by block."""
    block, parts = None, []

    def flush() -> list[tuple[int, int]]:
        if block is None:
            return []
        prints, second = (np.concatenate(p) for p in zip(*parts, strict=True))
        choice, _, one, two = block
        return list(block_links(prints, prints, choice) if one == two else block_links(prints[~second], prints[second], choice))

    for batch in batches:
        columns = [batch.column(c).to_numpy() for c in ("choice", "bits", "one", "two")]
        prints = batch.column("print").to_numpy().view(np.uint64)
        second = batch.column("part").to_numpy() != columns[2]
        changes = np.zeros(len(prints), bool)
        for c in columns:
            changes[1:] |= c[1:] != c[:-1]
        found = []
        for begin, end in zip([0, *np.flatnonzero(changes)], [*np.flatnonzero(changes), len(prints)], strict=True):
            own = tuple(int(c[begin]) for c in columns) if end > begin else block
            if own != block:
                found += flush()
                block, parts = own, []
            parts.append((prints[begin:end], second[begin:end]))
        yield _as_links(found)
    yield _as_links(flush())


def _as_links(found: list[tuple[int, int]]) -> pa.RecordBatch:
    pairs = np.array(found, np.uint64).reshape(-1, 2).view(np.int64)
    return pa.record_batch({"u": pairs[:, 0].copy(), "v": pairs[:, 1].copy()})


def close_fingerprints(prints: DataFrame) -> DataFrame:
    """Links ``(u, v)`` that connect all distinct values of column ``print`` at most four bits apart.

    Blocks above ``BLOCK_PART`` fingerprints are cut into parts, and every two parts are compared in
    a task that may run elsewhere.
    """
    tasks = int(prints.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    distinct = prints.select("print").distinct().repartition(tasks, "print")  # few bytes now, 35 times as many below
    blocks = distinct.mapInArrow(_blocks, "choice int, bits bigint, print bigint")
    sizes = blocks.groupBy("choice", "bits").agg(F.count("*").alias("n")).where("n > 1")
    parts = F.ceil(F.col("n") / BLOCK_PART).cast("int")
    # Spark takes the blocks for as small as the fingerprints, and would send all of them through the driver
    members = blocks.join(sizes.hint("merge"), ["choice", "bits"]).withColumn("part", F.pmod(F.xxhash64("print"), parts).cast("int"))
    sides = members.withColumn("other", F.explode(F.sequence(F.lit(0), parts - 1))).select(
        "choice", "bits", F.least("part", "other").alias("one"), F.greatest("part", "other").alias("two"), "part", "print"
    )
    by = ["choice", "bits", "one", "two"]
    return sides.repartition(*by).sortWithinPartitions(*by).mapInArrow(_link_blocks, "u bigint, v bigint")


def similar_documents(docs: DataFrame, id: str = "doc_id", text: str = "text") -> DataFrame:
    """``(id, fingerprint, component_id)`` for each row of ``docs``; the fingerprint as 16 hex digits.

    Texts without words, null ones included, all have fingerprint zero and are linked like any other.
    Repeated rows come back as often as they came; other columns are ignored. A component of rows
    whose ids are all null has no id. An empty table gives an empty one.
    """
    spark = docs.sparkSession
    texts = docs.select(F.col(id).alias("id"), F.col(text).alias("text"))
    path = run_dir(spark, "fingerprints")
    texts.mapInArrow(_fingerprints, f"id {texts.schema['id'].dataType.simpleString()}, print bigint").write.parquet(path)
    rows = spark.read.parquet(path)

    linked = connected_components(close_fingerprints(rows)).withColumnRenamed("node", "print")
    smallest = rows.groupBy("print").agg(F.min("id").alias("least"))
    named = smallest.join(linked, "print", "left").withColumn("component", F.coalesce("component", "print"))
    least = named.groupBy("component").agg(F.min("least").alias("component_id"))
    named = named.join(least, "component").select("print", "component_id")
    shown = F.lower(F.lpad(F.hex("print"), 16, "0")).alias("fingerprint")
    return rows.join(named, "print").select(F.col("id").alias(id), shown, "component_id")


def group_documents(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Fingerprint and group of every document."""
    return similar_documents(spark.read.parquet(f"{raw_dir}/documents.parquet"))
