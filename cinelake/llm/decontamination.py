"""Find benchmark items in training texts, also edited ones: rare n-gram seeds, then alignment.

Three-word windows of the test items that chance would hardly bring into a text are looked up in
all texts. Around each hit, the Smith-Waterman algorithm aligns the item's words with the text's and
scores how much of the item is there, in order, despite changed, added and missing words.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cinelake.llm.words import hash_words, in_slices, window_hashes

SEED = 3
#: A seed's words, drawn on their own, should meet less often than this in a text's windows.
RARE = 1e-8
LEAST_SEEDS = 5
BLOCK_ITEMS = 20_000
MATCH, MISMATCH, GAP = 2, -1, -1
LEAKED = 0.5
FILTER_BITS = 20

LEAK_SCHEMA = "item_id bigint, score double, first_word bigint, last_word bigint"


@dataclass
class SeedIndex:
    """Rare windows of a block of items: sorted hashes, and the item and place each comes from."""

    ids: list
    words: list[np.ndarray]
    hashes: np.ndarray
    item: np.ndarray
    place: np.ndarray
    lengths: tuple[int, ...]

    def __post_init__(self) -> None:
        self.maybe = np.zeros(1 << FILTER_BITS, bool)
        self.maybe[self.hashes >> np.uint64(64 - FILTER_BITS)] = True

    def hits(self, words: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Places in the text and numbers of the seeds found there."""
        places, seeds = [], []
        for size in self.lengths:
            windows = window_hashes(words, size)
            at = np.flatnonzero(self.maybe[windows >> np.uint64(64 - FILTER_BITS)])
            first = np.searchsorted(self.hashes, windows[at])
            n = np.searchsorted(self.hashes, windows[at], side="right") - first
            places.append(np.repeat(at, n))
            seeds.append(np.repeat(first - np.cumsum(n) + n, n) + np.arange(n.sum()))
        return np.concatenate(places), np.concatenate(seeds)


def build_index(ids: list, words: list[np.ndarray], shares: dict[int, float]) -> SeedIndex:
    """Seeds of each item: its rare windows, and its ``LEAST_SEEDS`` rarest at any rate."""
    found: list[tuple[np.ndarray, np.ndarray, int]] = []
    lengths = set()
    for number, own in enumerate(words):
        size = min(SEED, len(own))
        if not size:
            continue
        lengths.add(size)
        logs = np.log([max(shares.get(int(w), 0.0), 1e-12) for w in own])
        rarity = sum(logs[i : len(own) - size + 1 + i] for i in range(size))
        keep = (rarity <= np.log(RARE)) | (np.argsort(np.argsort(rarity)) < LEAST_SEEDS)
        at = np.flatnonzero(keep)
        found.append((window_hashes(own, size)[at], at, number))
    hashes = np.concatenate([h for h, _, _ in found]) if found else np.zeros(0, np.uint64)
    place = np.concatenate([p for _, p, _ in found]) if found else np.zeros(0, np.int64)
    item = np.repeat([n for _, _, n in found], [len(p) for _, p, _ in found]) if found else np.zeros(0, np.int64)
    order = np.argsort(hashes, kind="stable")
    return SeedIndex(ids, words, hashes[order], item[order].astype(np.int64), place[order], tuple(sorted(lengths)))


def align(item: np.ndarray, text: np.ndarray) -> tuple[float, int, int]:
    """Best local alignment: its score as a share of a perfect one, and its first and last word in the text.

    Rows of the score table are computed whole: a gap along the row is a running maximum of scores
    that lose ``GAP`` with each column.
    """
    columns = np.arange(len(text) + 1)
    above = np.zeros(len(text) + 1, np.int64)
    begun = columns.copy()
    best, span = 0, (0, 0)
    for word in item:
        diagonal = np.concatenate([[0], above[:-1] + np.where(text == word, MATCH, MISMATCH)])
        skipped = above + GAP
        row = np.maximum(np.maximum(diagonal, skipped), 0)
        origin = np.where(diagonal >= skipped, np.concatenate([[0], begun[:-1]]), begun)
        origin = np.where(row > 0, origin, columns)
        rising = np.maximum.accumulate(row - GAP * columns)
        source = np.maximum.accumulate(np.where(row - GAP * columns == rising, columns, 0))
        above, begun = rising + GAP * columns, origin[source]
        top = int(above.argmax())
        if above[top] > best:
            best, span = int(above[top]), (int(begun[top]), top - 1)
    return best / (MATCH * max(len(item), 1)), *span


def find_in_texts(texts: pa.Array, index: SeedIndex, least: float = LEAKED) -> list[tuple[int, int, float, int, int]]:
    """``(row, item number, score, first word, last word)``: each item's best place in each text."""
    words, at = hash_words(texts)
    places, seeds = index.hits(words)
    rows = np.searchsorted(at, places, side="right") - 1
    items = index.item[seeds]
    begins = places - index.place[seeds]
    order = np.lexsort([begins, items, rows])
    best: dict[tuple[int, int], tuple[float, int, int]] = {}
    last = (-1, -1, -1)
    for row, number, begin in zip(rows[order].tolist(), items[order].tolist(), begins[order].tolist(), strict=True):
        item = index.words[number]
        slack = len(item) // 2 + 2
        if (row, number) == last[:2] and begin <= last[2] + slack // 2:
            continue  # within the stretch aligned last
        last = (row, number, begin)
        start = max(begin - slack, at[row])
        score, first, end = align(item, words[start : min(begin + len(item) + slack, at[row + 1])])
        if score >= max(least, best.get((row, number), (0,))[0]):
            best[row, number] = score, int(start - at[row]) + first, int(start - at[row]) + end
    return [(*key, *found) for key, found in best.items()]


def seed_indexes(docs: DataFrame, benchmark: DataFrame) -> Iterator[SeedIndex]:
    """Indexes of ``BLOCK_ITEMS`` items each, so that any number of items is searched in blocks.

    How rare a word is comes from counts over all texts of ``docs``.
    """
    spark = docs.sparkSession
    rows = benchmark.select(F.col("item_id"), "text").where("text IS NOT NULL").toLocalIterator()
    while block := [r for _, r in zip(range(BLOCK_ITEMS), rows, strict=False)]:
        words, at = hash_words(pa.array([r["text"] for r in block]))
        vocabulary = spark.sparkContext.broadcast(np.unique(words))

        def count(batches: Iterator[pa.RecordBatch], vocabulary=vocabulary) -> Iterator[pa.RecordBatch]:
            known, total = vocabulary.value, 0
            counts = np.zeros(len(known) + 1, np.int64)
            for batch in in_slices(batches):
                tokens, _ = hash_words(batch.column(0))
                place = np.minimum(np.searchsorted(known, tokens), max(len(known) - 1, 0))
                counts[: len(known)] += np.bincount(place[known[place] == tokens], minlength=len(known)) if len(known) else 0
                total += len(tokens)
            counts[-1] = total
            used = np.flatnonzero(counts)
            yield pa.record_batch({"word": used, "n": counts[used]})

        counted = docs.select("text").mapInArrow(count, "word bigint, n bigint").groupBy("word").agg(F.sum("n")).collect()
        counts = dict(map(tuple, counted))
        total = max(counts.get(len(vocabulary.value), 0), 1)
        shares = {int(w): counts.get(i, 0) / total for i, w in enumerate(vocabulary.value)}
        yield build_index([r["item_id"] for r in block], [words[a:b] for a, b in zip(at[:-1], at[1:], strict=True)], shares)


def find_leaks(docs: DataFrame, benchmark: DataFrame, id: str = "doc_id") -> DataFrame:
    """``(id, item_id, score, first_word, last_word)`` for each text and item that is at least half in it.

    ``benchmark`` has ``item_id`` and ``text``. Null and wordless texts and items match nothing;
    repeated rows of either are reported as often as they occur.
    """
    spark = docs.sparkSession
    schema = f"{id} {docs.schema[id].dataType.simpleString()}, {LEAK_SCHEMA}"
    found = spark.createDataFrame([], schema)
    for index in seed_indexes(docs, benchmark):
        shared = spark.sparkContext.broadcast(index)

        def search(batches: Iterator[pa.RecordBatch], shared=shared) -> Iterator[pa.RecordBatch]:
            for batch in in_slices(batches):
                if leaks := find_in_texts(batch.column(1), shared.value):
                    row, item, *rest = zip(*leaks, strict=True)
                    columns = [batch.column(0).take(pa.array(row)), pa.array([shared.value.ids[i] for i in item], pa.int64()), *map(pa.array, rest)]
                    yield pa.RecordBatch.from_arrays(columns, [id, "item_id", "score", "first_word", "last_word"])

        found = found.union(docs.select(id, "text").mapInArrow(search, schema))
    return found


def remove_leaked(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The rows of ``docs`` whose ``text`` holds no benchmark item; no row leaves its partition."""
    text_at = docs.columns.index("text")
    for index in seed_indexes(docs, benchmark):
        shared = docs.sparkSession.sparkContext.broadcast(index)

        def clean(batches: Iterator[pa.RecordBatch], shared=shared) -> Iterator[pa.RecordBatch]:
            for batch in in_slices(batches):
                keep = np.ones(batch.num_rows, bool)
                keep[[leak[0] for leak in find_in_texts(batch.column(text_at), shared.value)]] = False
                yield batch.filter(pa.array(keep))

        docs = docs.mapInArrow(clean, docs.schema)
    return docs


def find_benchmark_leaks(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Benchmark items found in the documents."""
    docs, benchmark = (spark.read.parquet(f"{raw_dir}/{t}.parquet") for t in ("documents", "benchmark"))
    return find_leaks(docs, benchmark)
