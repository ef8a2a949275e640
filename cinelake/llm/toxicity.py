"""Toxic language by a learned lexicon, matched despite misspellings and read in its context.

The lexicon holds words and word stems that labelled toxic texts use and others don't. It is kept
as a trie; running a Levenshtein automaton over that trie gives one automaton whose states are
(trie node, edits so far), made step by step as words ask for them. Matches inside quotations or
after reporting words count apart from abuse.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cinelake.llm.language_model import held_out_fold
from cinelake.llm.near_duplicates import shingle_sets
from cinelake.llm.words import in_slices, mix

TRAINING_DOCS = 20_000
SHORTEST_STEM = 4
PURE = 0.95
COPY_KEYS, COPY_HASHES = 4, 4
WINDOW = 12
ROWS_AT_ONCE = 500
REMEMBERED = 300_000
WORD_END = "$"
QUOTES = set("\"“”„«»‘’")
#: Turns the matches of a text into those it would have with all its abuse misspelled.
MISSPELL = np.array([[0.0, 1, 0], [0, 1, 0], [0, 0, 1]])
#: Words that report what someone else said.
REPORTING = frozenset(
    "said says called quote quoted wrote word term sagte nannte zitat wort dit appelé citation mot dijo llamó cita palabra".split()
)
_PART = re.compile(r"[^\W_]+")


@dataclass
class Lexicon:
    """Entries end in ``WORD_END`` if they are whole words; others match any word they begin."""

    entries: list[str]
    innocent: frozenset[str] = frozenset()

    def __post_init__(self) -> None:
        self.nodes: list[dict[str, int]] = [{}]
        self.entry: list[str | None] = [None]
        self.allowed = [0]  # edits that some entry below the node allows
        for entry in self.entries:
            at, edits = 0, self.edits(entry)
            self.allowed[0] = max(self.allowed[0], edits)
            for letter in entry:
                if letter not in self.nodes[at]:
                    self.nodes[at][letter] = len(self.nodes)
                    self.nodes.append({})
                    self.entry.append(None)
                    self.allowed.append(0)
                at = self.nodes[at][letter]
                self.allowed[at] = max(self.allowed[at], edits)
            self.entry[at] = entry
        self.forget()

    def forget(self) -> None:
        """Drop the states made so far but the start."""
        self.numbers: dict[tuple, int] = {(): 0}
        self.states: list[tuple] = [()]
        self.found: list[tuple[int, int]] = [(3, 3)]  # edits of the best stem, and of the best word that ends here
        self.steps: dict[tuple[int, str], int] = {}
        self.start = self._state({0: 0})

    @staticmethod
    def edits(entry: str) -> int:
        """Edits allowed by length: one from four letters on (stems: from six), two from eleven on."""
        n = len(entry.rstrip(WORD_END))
        return 0 if n < (4 if entry.endswith(WORD_END) else 6) else 1 if n < 11 else 2

    def _state(self, places: dict[int, int]) -> int:
        """Number of the state with these nodes and edits, and those a word reaches by leaving letters out."""
        todo = list(places.items())
        while todo:
            node, edits = todo.pop()
            for letter, child in self.nodes[node].items():
                if letter != WORD_END and edits < min(self.allowed[child], places.get(child, 3) - 1):
                    places[child] = edits + 1
                    todo.append((child, edits + 1))
        state = tuple(sorted(places.items()))
        if state not in self.numbers:
            self.numbers[state] = len(self.states)
            self.states.append(state)
            ends = [(self.nodes[node].get(WORD_END, 0), edits) for node, edits in state]
            best = lambda at: min((e for n, e in at if self.entry[n] and e <= self.edits(self.entry[n])), default=3)
            self.found.append((best(state), best(ends)))
        return self.numbers[state]

    def _step(self, state: int, letter: str) -> int:
        after: dict[int, int] = {}
        for node, edits in self.states[state]:
            moves = [(child, edits + (own != letter)) for own, child in self.nodes[node].items() if own != WORD_END]
            for child, cost in [*moves, (node, edits + 1)]:
                if cost <= self.allowed[child] and after.get(child, 3) > cost:
                    after[child] = cost
        self.steps[state, letter] = number = self._state(after)
        return number

    def match(self, word: str) -> int:
        """Edits between a lower-case word and the nearest entry; 3 if none is near enough."""
        state, best, steps = self.start, 3, self.steps
        for letter in word:
            known = steps.get((state, letter))
            state = self._step(state, letter) if known is None else known
            if not state:
                break
            best = min(best, self.found[state][0])
        best = min(best, self.found[state][1])
        return 3 if best < 3 and word in self.innocent else best


class Reader:
    """Counts matches in texts: abuse, abuse misspelled, and quoted."""

    def __init__(self, lexicon: Lexicon):
        self.lexicon = lexicon
        self.hits: dict[str, int] = {}
        self.seen: set[str] = set()

    def evidence(self, texts: list[str | None]) -> np.ndarray:
        runs = [(text or "").lower().split() for text in texts]
        new = set().union(*runs) - self.seen
        if len(self.seen) > REMEMBERED:
            self.seen = set()
            self.lexicon.forget()
        self.seen |= new
        for run in new:
            edits = min((self.lexicon.match(part) for part in _PART.findall(run)), default=3)
            if edits < 3:
                self.hits[run] = edits
        return np.array([self._weigh(own) for own in runs]).reshape(-1, 3)

    def _weigh(self, words: list[str]) -> tuple[float, float, float]:
        """Matches weigh more beside others within the window, and apart where they are quoted."""
        if self.hits.keys().isdisjoint(words):
            return 0.0, 0.0, 0.0
        places = [i for i, w in enumerate(words) if w in self.hits]
        total = [0.0, 0.0, 0.0]
        for k, at in enumerate(places):
            before, after = words[max(0, at - WINDOW) : at + 1], words[at : at + WINDOW + 1]
            opened = sum(len(QUOTES & {w[0]}) for w in before) > sum(len(QUOTES & {w.rstrip(".,;:!?")[-1:]}) for w in before[:-1])
            closed = any(QUOTES & {w.rstrip(".,;:!?")[-1:]} for w in after)
            quoted = (opened and closed) or not REPORTING.isdisjoint(before[-4:])
            near = sum(abs(at - other) <= WINDOW for other in places[max(0, k - 1) : k + 2]) - 1
            total[2 if quoted else min(self.hits[words[at]], 1)] += 1 + 0.5 * near
        return tuple(total)


@dataclass
class ToxicityModel:
    lexicon: Lexicon
    weights: np.ndarray

    @staticmethod
    def inputs(evidence: np.ndarray) -> np.ndarray:
        return np.column_stack([np.ones(len(evidence)), np.log1p(evidence)])

    def score(self, evidence: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(self.inputs(evidence) @ self.weights, -30, 30)))


def _logistic(x: np.ndarray, y: np.ndarray, ridge: float = 0.1) -> np.ndarray:
    """Logistic regression by Newton's method with a small ridge."""
    w = np.zeros(x.shape[1])
    for _ in range(25):
        p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
        slope = x.T @ (y - p) - ridge * w
        w += np.linalg.solve((x * (p * (1 - p))[:, None]).T @ x + ridge * np.eye(len(w)), slope)
    return w


def choose_entries(prefixes: pd.DataFrame, toxic: int, clean: int, tested: int) -> list[str]:
    """Words and stems whose use in toxic texts can't be chance, given counts of texts by prefix.

    ``prefixes`` has ``prefix``, ``toxic`` and ``clean``. A prefix counts if nearly all its texts are
    toxic and that is unlikely among the ``tested`` prefixes, however many toxic texts lack it, so
    that rare terms and those of rare languages count too. Each is made longer while one longer prefix
    accounts for nearly all of its uses, so that stems end where their endings begin to differ.
    """
    share = toxic / max(toxic + clean, 1)
    counts = {p: (t, c) for p, t, c in prefixes.itertuples(index=False) if t >= PURE * (t + c)}
    least = np.log(10 * max(tested, 1)) / -np.log(np.clip(share, 1e-9, 0.9))
    strong = {p for p, (t, _) in counts.items() if t >= least}
    longer: dict[str, str] = {}
    for p in strong:
        if p[:-1] in counts and counts[p][0] >= 0.9 * counts[p[:-1]][0]:
            longer[p[:-1]] = p
    chosen = set()
    for p in strong:
        if not any(p[:n] in strong for n in range(1, len(p))):
            while p in longer:
                p = longer[p]
            if len(p.rstrip(WORD_END)) >= SHORTEST_STEM:
                chosen.add(p)
    return sorted(chosen)


def drop_copies(texts: DataFrame) -> DataFrame:
    """The rows of ``(doc_id, text, toxic)`` that aren't near copies of one with a smaller ``doc_id``.

    Texts count as copies if one of ``COPY_KEYS`` groups of ``COPY_HASHES`` minimum hashes agrees in full:
    nearly always if they share nine shingles in ten, and once in thirty if they share three.
    """

    def keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in in_slices(batches):
            sets = [s if len(s) else np.zeros(1, np.uint64) for s in shingle_sets(batch.column("text"))]
            lowest = [[mix(s + np.uint64(i)).min() for i in range(COPY_KEYS * COPY_HASHES)] for s in sets]
            groups = np.array(lowest, np.uint64).reshape(-1, COPY_KEYS, COPY_HASHES).view(np.int64)
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(groups.tolist(), pa.list_(pa.list_(pa.int64())))], [*batch.schema.names, "keys"])

    schema = T.StructType([*texts.schema.fields, T.StructField("keys", T.ArrayType(T.ArrayType(T.LongType())))])
    keyed = texts.mapInArrow(keys, schema).checkpoint()
    shared = keyed.select("doc_id", F.posexplode("keys").alias("group", "key"))
    first = shared.groupBy("group", "key").agg(F.min("doc_id").alias("first"), F.count("*").alias("n")).where("n > 1").drop("n")
    copies = shared.join(first, ["group", "key"]).where("doc_id > first").select("doc_id").distinct()
    return keyed.join(copies, "doc_id", "anti").drop("keys")


def learn(docs: DataFrame, labels: DataFrame, training_docs: int = TRAINING_DOCS) -> ToxicityModel:
    """Learn lexicon and weights from at most ``training_docs`` labelled documents.

    ``labels`` has ``doc_id`` and ``toxic``. Of near copies one is learned from. Each toxic text counts
    a second time as if its terms were misspelled, since few labelled texts show how abuse is disguised.
    Without toxic examples the lexicon is empty and all scores are low.
    """
    labels = labels.where("doc_id IS NOT NULL AND toxic IS NOT NULL").groupBy("doc_id").agg(F.max("toxic").cast("int").alias("toxic"))
    chosen = labels.orderBy(F.xxhash64("doc_id"), "doc_id").limit(training_docs)
    rows = drop_copies(docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id"))
    rows = rows.select("text", "toxic", F.pmod(F.xxhash64("text"), F.lit(2)).alias("half")).checkpoint()

    words = rows.select("toxic", "half", F.explode(F.array_distinct(F.split(F.lower("text"), r"[^\p{L}\p{N}]+"))).alias("word"))
    clean = 1 - F.col("toxic")
    words = words.where("word <> ''").groupBy("word").agg(
        F.sum("toxic").alias("toxic"), F.sum(clean).alias("clean"), F.sum(clean * F.col("half")).alias("clean_1")
    )
    words = words.checkpoint()
    prefix = F.substring(F.concat("word", F.lit(WORD_END)), F.lit(1), F.col("n"))
    prefixes = (
        words.withColumn("n", F.explode(F.sequence(F.lit(3), F.greatest(F.length("word") + 1, F.lit(3)))))
        .groupBy(prefix.alias("prefix")).agg(F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean"))
        .checkpoint()
    )
    pure = prefixes.where(f"toxic >= 5 AND toxic >= {PURE} * (toxic + clean)").toPandas()
    n = {r["toxic"]: r["count"] for r in rows.groupBy("toxic").count().collect()}
    lexicon = Lexicon(choose_entries(pure, n.get(1, 0), n.get(0, 0), prefixes.count()))

    near = F.udf(lambda word: lexicon.match(word) in (1, 2), T.BooleanType())
    innocent = words.where("clean > 0 AND clean >= toxic").where(near("word")).select("word", "clean", "clean_1").toPandas()
    # either half is read without the innocent words that only it holds, so that chance matches show as in new texts
    other = [innocent[innocent["clean_1"] > 0], innocent[innocent["clean"] > innocent["clean_1"]]]
    halves = [
        _evidence(rows.where(F.col("half") == i), Lexicon(lexicon.entries, frozenset(known["word"])), "toxic").toPandas()
        for i, known in enumerate(other)
    ]
    seen = pd.concat(halves)
    lexicon = Lexicon(lexicon.entries, frozenset(innocent["word"]))
    found, toxic = seen[["abuse", "misspelled", "quoted"]].to_numpy(float), seen["toxic"].to_numpy(float)
    disguised = found[toxic == 1] @ MISSPELL
    x = ToxicityModel.inputs(np.vstack([found, disguised]))
    return ToxicityModel(lexicon, _logistic(x, np.concatenate([toxic, np.ones(len(disguised))])) if len(x) else np.array([-3.0, 0, 0, 0]))


def _evidence(docs: DataFrame, lexicon: Lexicon, keep: str) -> DataFrame:
    def read(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        reader = Reader(lexicon)
        for batch in batches:
            for at in range(0, len(batch), ROWS_AT_ONCE):
                part = batch.iloc[at : at + ROWS_AT_ONCE]
                found = reader.evidence(part["text"].tolist())
                yield pd.DataFrame({keep: part[keep].to_numpy(), "abuse": found[:, 0], "misspelled": found[:, 1], "quoted": found[:, 2]})

    kind = docs.schema[keep].dataType.simpleString()
    return docs.select(keep, "text").mapInPandas(read, f"{keep} {kind}, abuse double, misspelled double, quoted double")


def score(docs: DataFrame, model: ToxicityModel, id: str = "doc_id") -> DataFrame:
    """``(id, abuse, misspelled, quoted, score)`` of each whole text; null and empty ones have no evidence."""
    found = _evidence(docs, model.lexicon, id)
    b, *w = map(float, model.weights)
    total: Column = F.lit(b)
    for column, weight in zip(("abuse", "misspelled", "quoted"), w, strict=True):
        total = total + weight * F.log1p(column)
    return found.withColumn("score", 1 / (1 + F.exp(-total)))


def remove_toxic(docs: DataFrame, model: ToxicityModel, from_score: float = 0.7) -> DataFrame:
    """The rows of ``docs`` whose ``text`` scores below ``from_score``; no row leaves its partition."""
    text_at = docs.columns.index("text")

    def clean(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        reader = Reader(model.lexicon)
        for part in in_slices(batches, ROWS_AT_ONCE):
            scores = model.score(reader.evidence(part.column(text_at).to_pylist()))
            yield part.filter(pa.array(scores < from_score))

    return docs.mapInArrow(clean, docs.schema)


def score_toxicity(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Toxicity of every document; labels of one fold of ids are never learned from."""
    docs, labels = (spark.read.parquet(f"{raw_dir}/{t}.parquet") for t in ("documents", "labels"))
    held_out = held_out_fold(F.col("doc_id"), 3, 1)
    scores = score(docs, learn(docs, labels.where(~held_out)))
    return scores.select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.7).cast("int").alias("predicted"))
