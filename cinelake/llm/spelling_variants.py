"""Words of a corpus that differ by one inserted, deleted or replaced letter, and their usual form.

The vocabulary's minimal acceptor is composed with a one-edit transducer and with itself again;
what the composition accepts are the pairs of near words. It is built and walked slice by slice:
a pair agrees on the first or on the last half of its letters, so each slice starts where that half
has been read, holds only the words that share it, and runs in whatever task it falls to.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cinelake.llm.words import in_slices
from cinelake.session import run_dir

LETTERS = re.compile("[A-Za-zÀ-ÿ]+")
MIN_LETTERS = 5
MIN_COUNT = 3
HELD_WORDS = 200_000


def lower_ascii(text: str) -> str:
    """The text with A-Z as a-z and every other character as it was."""
    return text.encode().lower().decode()


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Counts of the words of a partition, given out whenever many different ones are held."""
    counts = Counter()

    def held() -> pa.RecordBatch:
        long = {w: n for w, n in counts.items() if len(w) >= MIN_LETTERS}
        counts.clear()
        return pa.record_batch({"word": pa.array(long.keys(), pa.string()), "n": pa.array(long.values(), pa.int64())})

    for batch in in_slices(batches):
        for text in batch.column("text"):
            counts.update(LETTERS.findall(lower_ascii(text.as_py() or "")))
            if len(counts) > HELD_WORDS:
                yield held()
    yield held()


def count_words(docs: DataFrame, text: str = "text") -> DataFrame:
    """``(word, n)``: words of at least five letters that occur three times or more in all texts.

    A word is a longest run of the letters A-Z, a-z and U+00C0 to U+00FF, with A-Z read as a-z.
    Null texts have none.
    """
    found = docs.select(F.col(text).alias("text")).mapInArrow(_count, "word string, n bigint")
    return found.groupBy("word").agg(F.sum("n").alias("n")).where(F.col("n") >= MIN_COUNT)


class Acceptor:
    """The smallest automaton that accepts just the given words; state ids index ``arcs`` and ``final``."""

    def __init__(self, words: list[str]):
        self.arcs: list[dict[str, int]] = []
        self.final: list[bool] = []
        self._known: dict[tuple, int] = {}
        path: list[tuple[dict[str, int], str]] = [({}, "")]
        ends = [False]
        before = ""
        for word in sorted(words):
            shared = 0
            while shared < min(len(word), len(before)) and word[shared] == before[shared]:
                shared += 1
            self._close(path, ends, shared)
            for letter in word[shared:]:
                path.append(({}, letter))
                ends.append(False)
            ends[-1] = True
            before = word
        self._close(path, ends, 0)
        self.start = self._state(path[0][0], ends[0])

    def _state(self, arcs: dict[str, int], final: bool) -> int:
        key = (final, *arcs.items())
        if key not in self._known:
            self._known[key] = len(self.arcs)
            self.arcs.append(arcs)
            self.final.append(final)
        return self._known[key]

    def _close(self, path: list, ends: list[bool], depth: int) -> None:
        """No later word passes through the states below ``depth``: merge them with equal ones."""
        while len(path) > depth + 1:
            arcs, letter = path.pop()
            path[-1][0][letter] = self._state(arcs, ends.pop())


def _read(link: tuple | None) -> str:
    letters = []
    while link:
        link, letter = link
        letters.append(letter)
    return "".join(reversed(letters))


def one_edit_pairs(words: list[str]) -> Iterator[tuple[str, str]]:
    """Each pair of different words one edit apart, once; of unequal ones the longer comes first.

    A state of the composition is a state of the acceptor for either word, whether the edit was
    made, and after an inserted letter that letter: the other word may not go on with it, as the
    same pair would then have a later place for the edit.
    """
    acceptor = Acceptor(words)
    arcs, final = acceptor.arcs, acceptor.final
    stack = [(acceptor.start, acceptor.start, False, "", None, None)]
    while stack:
        a, b, edited, barred, u, v = stack.pop()
        if edited:
            if final[a] and final[b]:
                yield _read(u), _read(v)
            for letter, onward in arcs[a].items():
                if letter != barred and letter in arcs[b]:
                    stack.append((onward, arcs[b][letter], True, "", (u, letter), (v, letter)))
            continue
        out = list(arcs[a].items())
        for i, (letter, onward) in enumerate(out):
            stack.append((onward, onward, False, "", (u, letter), (u, letter)))
            stack.append((onward, a, True, letter, (u, letter), u))
            for other, aside in out[:i]:
                stack.append((onward, aside, True, "", (u, letter), (u, other)))


def _slices(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Each word under the halves it can share with a word of its length, one more or one less."""
    for batch in in_slices(batches, 10_000):
        rows = []
        for word, n in zip(batch.column("word").to_pylist(), batch.column("n").to_pylist(), strict=True):
            for size in range(max(len(word) - 1, MIN_LETTERS), len(word) + 1):
                half = size // 2
                rows += [(size, False, word[:half], word[half:], n), (size, True, word[-half:], word[:-half], n)]
        columns = zip(*rows, strict=True) if rows else [[]] * 5
        yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, SLICE.types, strict=True)], schema=SLICE)


SLICE = pa.schema([("size", pa.int32()), ("at_end", pa.bool_()), ("shared", pa.string()), ("rest", pa.string()), ("n", pa.int64())])
SLICE_DDL = "size int, at_end boolean, shared string, rest string, n bigint"
NEAR_DDL = "word string, other string, other_n bigint"


def _near_in_slice(size: int, at_end: bool, shared: str, rest: dict[str, int]) -> Iterator[tuple[str, str, int]]:
    """Near words of a slice, both ways; pairs that another slice finds are left out."""
    if len(rest) < 2:
        return
    turned = [r[::-1] for r in rest] if at_end else list(rest)
    for u, v in one_edit_pairs(turned):
        if len(u) == len(v) > size - len(shared):
            continue
        if at_end:
            u, v = u[::-1], v[::-1]
            one, two = u + shared, v + shared
            if one[: len(shared)] == two[: len(shared)]:
                continue
        else:
            one, two = shared + u, shared + v
        yield one, two, rest[v]
        yield two, one, rest[u]


def _near(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Near words of all slices of a partition that is sorted by slice."""
    current, rest = None, {}

    def as_batch(found: list) -> pa.RecordBatch:
        words, others, counts = zip(*found, strict=True) if found else ([], [], [])
        return pa.record_batch({"word": pa.array(words, pa.string()), "other": pa.array(others, pa.string()), "other_n": pa.array(counts, pa.int64())})

    for batch in in_slices(batches, 10_000):
        found = []
        for size, at_end, shared, own, n in zip(*(c.to_pylist() for c in batch.columns), strict=True):
            if (size, at_end, shared) != current:
                if current:
                    found += _near_in_slice(*current, rest)
                current, rest = (size, at_end, shared), {}
            rest[own] = n
        yield as_batch(found)
    yield as_batch(list(_near_in_slice(*current, rest)) if current else [])


def near_words(words: DataFrame) -> DataFrame:
    """``(word, other, other_n)`` for every ordered pair of words one edit apart in ``(word, n)``.

    A task holds the words of one length (and one letter more) that share half their letters.
    """
    by = ["size", "at_end", "shared"]
    slices = words.select("word", "n").mapInArrow(_slices, SLICE_DDL)
    return slices.repartition(*by).sortWithinPartitions(*by).mapInArrow(_near, NEAR_DDL)


def _follow(forms: DataFrame) -> DataFrame:
    """``(word, root)``: where the forms of ``(word, form)`` lead. Each round doubles the steps taken."""
    steps = forms.select("word", F.coalesce("form", "word").alias("root")).checkpoint()
    while True:
        onward = steps.select(F.col("word").alias("root"), F.col("root").alias("next"))
        further = steps.join(onward, "root").select("word", "root", "next").checkpoint()
        steps = further.select("word", F.col("next").alias("root"))
        if further.where("root <> next").isEmpty():
            return steps


def spelling_variants(docs: DataFrame, text: str = "text") -> DataFrame:
    """``(word, form, root, n, n_near, form_n)`` for each word of ``count_words``.

    ``form`` is the most frequent near word (of equally frequent ones the first in code-point order)
    if it occurs at least twice as often, else null; ``root`` is where following forms ends, the word
    itself if it has none. Extra columns are ignored; without such words the result is empty.
    """
    spark = docs.sparkSession
    path = run_dir(spark, "vocabulary")
    count_words(docs, text).write.parquet(path)
    words = spark.read.parquet(path)
    best = F.min_by(F.struct("other", "other_n"), F.struct(-F.col("other_n"), F.col("other")))
    near = near_words(words).groupBy("word").agg(F.count("*").alias("n_near"), best.alias("best"))
    usual = F.col("best.other_n") >= 2 * F.col("n")
    formed = words.join(near, "word", "left").select(
        "word", "n", F.coalesce("n_near", F.lit(0)).cast("bigint").alias("n_near"),
        F.when(usual, F.col("best.other")).alias("form"), F.when(usual, F.col("best.other_n")).alias("form_n"),
    ).checkpoint()
    return formed.join(_follow(formed), "word").select("word", "form", "root", "n", "n_near", "form_n")
