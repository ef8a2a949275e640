"""N-gram language model of a corpus, kept as Elias-Fano tries, and scores of texts under it.

Every word, pair and triple counts, however large the corpus is; pairs and triples are kept from
two occurrences on. They are dealt over shards by their first two words, so that each shard holds
a whole trie of contexts and successors that fits in one task. A text's log probability is a sum of
one value for each of its words, stored pairs and stored triples; so each shard adds up what it
knows, and no text needs more than one shard at a time. Only common words are held in memory: at
most ``1 / common_share`` words can each make up ``common_share`` of all tokens.
"""

from __future__ import annotations

import pickle
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cinelake.llm.elias_fano import EliasFano
from cinelake.llm.words import hash_words, in_slices, mix
from cinelake.session import remove_run_folder, run_dir

WORD_BYTES = 6
WORD_MASK = np.uint64((1 << 8 * WORD_BYTES) - 1)
END = np.uint64(0xE0D0FE0D0F7E47) & WORD_MASK
#: Stands for the next word where a text ends.
NONE = np.uint64(0)
#: Bytes of the next word's hash within its context, whose number takes the others.
NEXT_BYTES = 4
NEXT_MASK = np.uint64((1 << 8 * NEXT_BYTES) - 1)
COUNT_BYTES = 4
LEAST_COUNT = 2
DISCOUNT = 0.75
STEPS_A_DECADE = 2048
FLUSH_TOKENS = 1_000_000
NGRAM_TOKENS = 700_000
FLUSH_ROWS = 60_000
ROW_BYTES = 2
SHARD_TOKENS = 1_000_000
#: Questions that a task looks up at once.
TOGETHER = 100_000
FREE_SHUFFLES = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def tokens_of(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Word hashes with an end token after each text, and where each text begins."""
    words, at = hash_words(texts)
    return np.insert(words & WORD_MASK, at[1:], END), at + np.arange(len(at))


def _counted(batches: Iterator[np.ndarray]) -> Iterator[pa.RecordBatch]:
    """Distinct tokens with counts, summed over a few million tokens at a time."""
    held: list[np.ndarray] = []

    def flush() -> pa.RecordBatch:
        keys, n = np.unique(np.concatenate(held), return_counts=True)
        held.clear()
        return pa.record_batch({"h": keys.view(np.int64), "n": n.astype(np.int64)})

    for keys in batches:
        held.append(keys)
        if sum(map(len, held)) >= FLUSH_TOKENS:
            yield flush()
    if held:
        yield flush()


def packed(values: np.ndarray, width: int) -> bytes:
    """The low ``width`` bytes of each value."""
    return values.astype("<u8").view(np.uint8).reshape(-1, 8)[:, :width].tobytes()


def unpacked(data: bytes, width: int) -> np.ndarray:
    out = np.zeros((len(data) // width, 8), np.uint8)
    out[:, :width] = np.frombuffer(data, np.uint8).reshape(-1, width)
    return out.view("<u8").ravel()


def pressed(values: np.ndarray, width: int) -> bytes:
    """Sorted or small values, compressed: all lowest bytes, then all second ones, and so on."""
    planes = values.astype("<u8").view(np.uint8).reshape(-1, 8)[:, :width].T.tobytes()
    return zstandard.compress(planes, 1)


def unpressed(data: bytes, width: int) -> np.ndarray:
    planes = np.frombuffer(zstandard.decompress(data), np.uint8).reshape(width, -1)
    out = np.zeros((planes.shape[1], 8), np.uint8)
    out[:, :width] = planes.T
    return out.view("<u8").ravel()


def pair_keys(before: np.ndarray, words: np.ndarray) -> np.ndarray:
    """Hashes of ``WORD_BYTES`` bytes."""
    return mix(mix(before) + words) >> np.uint64(64 - 8 * WORD_BYTES)


def _in_context(tokens: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Each token's previous one (an end before a text's first) and next one (none after an end)."""
    after = np.append(tokens[1:], NONE)
    after[tokens == END] = NONE
    return np.concatenate([[END], tokens[:-1]]), after


def _shard_of(keys: np.ndarray, shards: int) -> np.ndarray:
    top = np.uint64(8 * WORD_BYTES - 32)
    return ((keys >> top) * np.uint64(shards) >> np.uint64(32)).astype(np.int64)


def _by_shard(shard: np.ndarray, shards: int) -> Iterator[tuple[int, slice]]:
    """Runs of equal values of a sorted column of shard numbers."""
    edges = np.flatnonzero(np.diff(shard, prepend=-1, append=shards))
    for begin, end in zip(edges[:-1], edges[1:], strict=True):
        yield int(shard[begin]), slice(begin, end)


def _starts(*sorted_columns: np.ndarray) -> np.ndarray:
    """Where a new combination of values begins."""
    new = np.zeros(len(sorted_columns[0]), bool)
    new[:1] = True
    for column in sorted_columns:
        new[1:] |= column[1:] != column[:-1]
    return np.flatnonzero(new)


def _count_by_shard(tokens: np.ndarray, shards: int) -> pa.RecordBatch:
    """Distinct triples of some texts with counts, as one row for each shard."""
    before, after = _in_context(tokens)
    keys = pair_keys(before, tokens)
    # part of the next word's hash: should two share it, a triple may come twice, and is added up later
    order = np.argsort(keys << np.uint64(64 - 8 * WORD_BYTES) | after & np.uint64((1 << 64 - 8 * WORD_BYTES) - 1))
    new = _starts(keys[order], after[order])
    n, first = np.diff(new, append=len(order)), order[new]
    words = [column[first] for column in (before, tokens, after)]
    rows = [
        (own, *(packed(w[at], WORD_BYTES) for w in words), pressed(n[at], COUNT_BYTES))
        for own, at in _by_shard(_shard_of(keys[first], shards), shards)
    ]
    return pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*rows, strict=True)], ["shard", "u", "v", "w", "n"])


def _keep_repeated(table: pa.Table) -> pa.Table:
    """Pairs (``w`` is none) and triples of one shard that occur at least ``LEAST_COUNT`` times.

    ``own`` is the discounted count, for triples as a share of what their context leaves to shorter
    ones; ``rest`` is that share of all uses of the pair.
    """
    u, v, w = (unpacked(b"".join(table[c].to_pylist()), WORD_BYTES) for c in "uvw")
    n = np.concatenate([unpressed(part, COUNT_BYTES) for part in table["n"].to_pylist()]).astype(np.int64)
    keys = pair_keys(u, v)
    order = np.lexsort([w, keys])
    new = _starts(keys[order], w[order])
    n, first = np.add.reduceat(n[order], new), order[new]
    pairs = _starts(keys[first])
    uses = np.add.reduceat(n, pairs)
    triple = (n >= LEAST_COUNT) & (w[first] != NONE)
    own = np.where(triple, n - DISCOUNT, 0.0)
    rest = np.maximum(1 - np.add.reduceat(own, pairs) / uses, 1e-9)
    context = np.repeat(np.arange(len(pairs)), np.diff(pairs, append=len(n)))
    kept, at = np.flatnonzero(uses >= LEAST_COUNT), np.flatnonzero(triple)
    rows, context = np.concatenate([first[pairs[kept]], first[at]]), context[at]
    return pa.table({
        "shard": np.full(len(rows), table["shard"][0].as_py()),
        "u": u[rows].view(np.int64), "v": v[rows].view(np.int64),
        "w": np.concatenate([np.full(len(kept), NONE), w[first[at]]]).view(np.int64),
        "own": np.concatenate([uses[kept] - DISCOUNT, own[at] / (uses[context] * rest[context])]),
        "rest": np.concatenate([rest[kept], np.ones(len(at))]),
    })


def steps(log10: np.ndarray) -> np.ndarray:
    return np.round(STEPS_A_DECADE * log10).astype(np.int16)


class Trie:
    """What the pairs and triples of one shard add to a text's log10 probability.

    A pair's value also holds the back-off weight of the pair as a context. Triples are the
    successors of their pair: the pair's number, then the hash of the next word.
    """

    def __init__(self, u: np.ndarray, v: np.ndarray, w: np.ndarray, value: np.ndarray):
        keys = pair_keys(u, v)
        self.least = keys.min(initial=WORD_MASK)
        keys -= self.least
        pair = np.flatnonzero(w == NONE)
        pair = pair[np.argsort(keys[pair])]
        triple = np.flatnonzero(w != NONE)
        number = np.searchsorted(keys[pair], keys[triple]).astype(np.uint64)
        successors = number << np.uint64(8 * NEXT_BYTES) | w[triple] & NEXT_MASK
        order = np.argsort(successors)
        self.pairs, self.pair_value = EliasFano(keys[pair]), steps(value[pair])
        self.triples, self.triple_value = EliasFano(successors[order]), steps(value[triple[order]])

    def values(self, keys: np.ndarray, after: np.ndarray) -> np.ndarray:
        """Value of each pair and of the triple it forms with the next word, in steps; pairs are sorted."""
        new = _starts(keys)
        at, stored = self.pairs.find((keys[new] - self.least).view(np.int64))
        number = np.repeat(np.where(stored, at, -1), np.diff(new, append=len(keys)))
        out = np.where(number < 0, 0, np.append(self.pair_value, 0)[number]).astype(np.int64)
        longer = np.flatnonzero((number >= 0) & (after != NONE))
        at, stored = self.triples.find(number[longer] << 8 * NEXT_BYTES | after[longer].view(np.int64))
        out[longer[stored]] += self.triple_value[at[stored]]
        return out


@dataclass
class Vocabulary:
    """Words that make up a stated share of the corpus, with counts and back-off weights."""

    hashes: np.ndarray
    counts: np.ndarray
    rests: np.ndarray
    total: int
    distinct: int

    def find(self, tokens: np.ndarray) -> np.ndarray:
        """Place of each token, -1 where it is not in the vocabulary."""
        if not len(self.hashes):
            return np.full(len(tokens), -1)
        at = np.minimum(np.searchsorted(self.hashes, tokens), len(self.hashes) - 1)
        return np.where(self.hashes[at] == tokens, at, -1)

    def log_share(self, counts: np.ndarray | float) -> np.ndarray:
        return np.log10((counts + 0.5) / (self.total + 0.5 * (self.distinct + 1)))


@dataclass
class LanguageModel:
    """``words_path`` holds every word's count and back-off weight, ``tries_path`` a trie for each shard."""

    vocabulary: Vocabulary
    words_path: str
    tries_path: str
    shards: int


def _store(rows: DataFrame, path: str) -> None:
    """Write rows and free the shuffle files behind them at once, not when the driver next collects garbage."""
    conf = rows.sparkSession.conf
    before = conf.get(FREE_SHUFFLES, "false")
    conf.set(FREE_SHUFFLES, "true")
    try:
        rows.write.parquet(path)
    finally:
        conf.set(FREE_SHUFFLES, before)


def train(docs: DataFrame, text: str = "text", common_share: float = 1e-6) -> LanguageModel:
    """Count all texts of ``docs`` and build the model; null texts count as empty ones.

    Probabilities are smoothed by absolute discounting: what a context's kept successors leave goes
    to the shorter context, so that each context's probabilities sum to one. Words with at least
    ``common_share`` of all tokens are held in memory besides.
    """
    spark = docs.sparkSession
    counts_path, ngrams_path, pairs_path, words_path, tries_path = (
        run_dir(spark, f"language-model-{part}") for part in ("counts", "ngrams", "pairs", "words", "tries")
    )
    texts = docs.select(F.col(text).alias("text"))
    tokens = lambda batches: (tokens_of(b.column(0))[0] for b in in_slices(batches))
    counts = texts.mapInArrow(lambda batches: _counted(tokens(batches)), "h bigint, n bigint")
    _store(counts.groupBy("h").agg(F.sum("n").alias("n")), counts_path)
    counts = spark.read.parquet(counts_path)
    total, distinct = counts.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count("n")).first()
    shards = total // SHARD_TOKENS + 1

    def triples(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[np.ndarray] = []
        for own in tokens(batches):
            held.append(own)
            if sum(map(len, held)) >= NGRAM_TOKENS:
                yield _count_by_shard(np.concatenate(held), shards)
                held = []
        if held:
            yield _count_by_shard(np.concatenate(held), shards)

    found = texts.mapInArrow(triples, "shard bigint, u binary, v binary, w binary, n binary")
    kept = found.groupBy("shard").applyInArrow(_keep_repeated, "shard bigint, u bigint, v bigint, w bigint, own double, rest double")
    _store(kept, ngrams_path)
    ngrams = spark.read.parquet(ngrams_path)
    pairs, longer = ngrams.where(f"w = {NONE}"), ngrams.where(f"w <> {NONE}")

    used = pairs.groupBy(F.col("u").alias("h")).agg(F.sum("own").alias("own"))
    rest = F.greatest(1 - F.coalesce("own", F.lit(0.0)) / F.col("n"), F.lit(1e-9))
    _store(counts.join(used, "h", "left").select("h", "n", rest.alias("word_rest")), words_path)
    words = spark.read.parquet(words_path)

    share = (F.col("n") + 0.5) / (total + 0.5 * (distinct + 1))
    before = words.select(F.col("h").alias("u"), F.col("n").alias("uses"), "word_rest")
    pairs = pairs.join(before, "u").join(words.select(F.col("h").alias("v"), share.alias("share")), "v")
    odds = F.col("own") / (F.col("uses") * F.col("word_rest") * F.col("share"))
    pairs = pairs.select(
        "shard", "u", "v", (F.log10(odds + 1) + F.log10("rest")).alias("value"), ((odds + 1) * F.col("word_rest") * F.col("share")).alias("p")
    )
    _store(pairs, pairs_path)
    pairs = spark.read.parquet(pairs_path)
    shorter = pairs.select(F.col("u").alias("v"), F.col("v").alias("w"), "p")
    longer = longer.join(shorter, ["v", "w"]).select("shard", "u", "v", "w", F.log10(F.col("own") / F.col("p") + 1).alias("value"))

    def build(table: pa.Table) -> pa.Table:
        u, v, w = (table[c].to_numpy().view(np.uint64) for c in "uvw")
        return pa.table({"shard": table["shard"][:1], "trie": [pickle.dumps(Trie(u, v, w, table["value"].to_numpy()))]})

    entries = pairs.select("shard", "u", "v", F.lit(int(NONE)).cast("bigint").alias("w"), "value").union(longer)
    _store(entries.groupBy("shard").applyInArrow(build, "shard bigint, trie binary"), tries_path)
    for path in (counts_path, ngrams_path, pairs_path):
        remove_run_folder(spark, path)

    common = words.where(F.col("n") >= common_share * total).toArrow().sort_by("h")
    hashes, n, rests = (common[c].to_numpy() for c in ("h", "n", "word_rest"))
    return LanguageModel(Vocabulary(hashes.view(np.uint64), n, np.log10(rests), total, distinct), words_path, tries_path, shards)


def _ask(batches: Iterator[pa.RecordBatch], shards: int) -> Iterator[pa.RecordBatch]:
    """Pairs and next words of numbered texts, as one row for each shard and some thousand texts.

    Rows are told apart by their distance from the first, since numbers follow each other.
    """

    def flush(first: int, rows: np.ndarray, tokens: np.ndarray) -> pa.RecordBatch:
        before, after = _in_context(tokens)
        keys = pair_keys(before, tokens)
        order = np.argsort(keys)
        keys, after, rows = keys[order], after[order], rows[order]
        asked = [
            (own, first, pressed(keys[at], WORD_BYTES), packed(after[at], NEXT_BYTES), pressed(rows[at], ROW_BYTES))
            for own, at in _by_shard(_shard_of(keys, shards), shards)
        ]
        return pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*asked, strict=True)], ["shard", "first", "pairs", "after", "rows"])

    held: list[tuple[np.ndarray, np.ndarray]] = []
    first = 0
    for batch in in_slices(batches):
        numbers = batch.column(0).to_numpy()
        if held and (numbers[-1] - first >= FLUSH_ROWS or sum(len(t) for _, t in held) >= NGRAM_TOKENS):
            yield flush(first, *map(np.concatenate, zip(*held, strict=True)))
            held = []
        first = first if held else int(numbers[0])
        tokens, at = tokens_of(batch.column(1))
        held.append((np.repeat((numbers - first).astype(np.uint16), np.diff(at)), tokens))
    if held:
        yield flush(first, *map(np.concatenate, zip(*held, strict=True)))


def _sums(trie: Trie, asked: list[tuple[int, np.ndarray, np.ndarray, np.ndarray]]) -> Iterator[tuple[int, bytes, bytes]]:
    """What a trie adds to the texts of several questions, looked up together."""
    values = trie.values(np.concatenate([a[1] for a in asked]), np.concatenate([a[2] for a in asked]))
    ends = np.cumsum([len(a[1]) for a in asked])
    for (first, _, _, texts), own in zip(asked, np.split(values, ends[:-1]), strict=True):
        total = np.bincount(texts, own).astype(np.int32)
        changed = np.flatnonzero(total)
        yield first, changed.astype(np.uint16).tobytes(), total[changed].tobytes()


def _answer(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Sums by text of what each shard's trie adds; the trie comes before the shard's questions."""
    trie, shard = None, None
    for batch in batches:
        sums, asked = [], []
        for row in range(batch.num_rows):
            own, coded, first, pairs, after, texts = (column[row].as_py() for column in batch.columns)
            if asked and (own != shard or sum(len(a[1]) for a in asked) > TOGETHER):
                sums += _sums(trie, asked)
                asked = []
            if coded is not None:
                trie, shard = pickle.loads(coded), own
            elif own == shard:
                asked.append((first, unpressed(pairs, WORD_BYTES), unpacked(after, NEXT_BYTES), unpressed(texts, ROW_BYTES).astype(np.int64)))
        if asked:
            sums += _sums(trie, asked)
        columns = zip(*sums, strict=True) if sums else ([], [], [])
        yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, (pa.int64(), pa.binary(), pa.binary()), strict=True)], ["first", "rows", "sums"])


def _add_up(table: pa.Table) -> pa.Table:
    rows = np.frombuffer(b"".join(table["rows"].to_pylist()), np.uint16)
    total = np.bincount(rows, np.frombuffer(b"".join(table["sums"].to_pylist()), np.int32))
    changed = np.flatnonzero(total)
    return pa.table({"_row": changed + table["first"][0].as_py(), "gain": total[changed] / STEPS_A_DECADE})


def _gains(texts: DataFrame, model: LanguageModel) -> DataFrame:
    """``(_row, gain)``: what stored pairs and triples add to the score of each numbered text."""
    shards = model.shards
    asked = texts.mapInArrow(lambda batches: _ask(batches, shards), "shard bigint, first bigint, pairs binary, after binary, rows binary")
    tries = texts.sparkSession.read.schema("shard bigint, trie binary").parquet(model.tries_path)
    met = tries.unionByName(asked, allowMissingColumns=True).select("shard", "trie", "first", "pairs", "after", "rows")
    met = met.repartition("shard").sortWithinPartitions("shard", F.col("first").asc_nulls_first())
    sums = met.mapInArrow(_answer, "first bigint, rows binary, sums binary")
    return sums.groupBy("first").applyInArrow(_add_up, "_row bigint, gain double")


SCORES = ("n_tokens", "n_known", "train_tokens", "base_score", "score")


def score(docs: DataFrame, model: LanguageModel, text: str = "text") -> DataFrame:
    """Add ``n_tokens``, ``n_known``, ``train_tokens``, ``base_score`` and ``score`` to each row.

    A null or empty text consists of its end token. Rows may repeat; each is scored on its own. Columns
    of these names that ``docs`` has already are replaced. ``docs`` is read several times and must list
    its rows in the same order each time, as a stored table does.
    Common words are looked up in memory; the others are joined with the table of counts, and pairs
    and triples are looked up in the shards that hold them.
    """
    spark: SparkSession = docs.sparkSession
    shared = spark.sparkContext.broadcast(model.vocabulary)
    numbered = docs.drop(*(c for c in SCORES if c != text)).withColumn("_row", F.monotonically_increasing_id())

    def parts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        vocabulary = shared.value
        shares, rests = (np.append(x, 0.0) for x in (vocabulary.log_share(vocabulary.counts), vocabulary.rests))
        for batch in in_slices(batches):
            rows = batch.column(0).to_numpy()
            tokens, at = tokens_of(batch.column(1))
            place = vocabulary.find(tokens)
            rare = np.flatnonzero(place < 0)
            owner = np.searchsorted(at, rare, side="right") - 1
            total = lambda values: np.concatenate([np.add.reduceat(values, at[:-1]), np.zeros(len(rare), values.dtype)])
            yield pa.record_batch({
                "_row": np.concatenate([rows, rows[owner]]),
                "h": np.concatenate([rows, tokens[rare].view(np.int64)]),
                "rare": np.repeat([False, True], [len(rows), len(rare)]),
                "n_tokens": np.concatenate([np.diff(at), np.zeros(len(rare), np.int64)]),
                "common": total((place >= 0).astype(np.int64)),
                "base": total(shares[place]),
                "gain": total(rests[place]),
            })

    schema = "_row bigint, h bigint, rare boolean, n_tokens bigint, common bigint, base double, gain double"
    texts = numbered.select("_row", F.col(text).alias("text"))
    v = model.vocabulary
    seen = F.when(F.col("rare"), F.coalesce("n", F.lit(0)))
    share: Column = F.log10((seen + 0.5) / (v.total + 0.5 * (v.distinct + 1)))
    of_words = texts.mapInArrow(parts, schema).join(spark.read.parquet(model.words_path), "h", "left").select(
        "_row", "n_tokens", (F.col("common") + F.when(seen > 0, 1).otherwise(0)).alias("n_known"),
        (F.col("base") + F.coalesce(share, F.lit(0.0))).alias("base"),
        (F.col("gain") + F.when(seen > 0, F.log10("word_rest")).otherwise(0.0)).alias("gain"),
    )
    sums = of_words.unionByName(_gains(texts, model), allowMissingColumns=True).groupBy("_row").agg(
        F.sum("n_tokens").alias("n_tokens"), F.sum("n_known").alias("n_known"), F.sum("base").alias("base_score"), F.sum("gain").alias("_gain")
    )
    return (
        numbered.join(sums, "_row")
        .withColumn("train_tokens", F.lit(v.total).cast("bigint"))
        .withColumn("score", F.col("base_score") + F.col("_gain"))
        .drop("_row", "_gain")
    )


def held_out_fold(key: Column, folds: int, fold: int) -> Column:
    """Whether a row belongs to the given fold by the CRC-32 of its id; null ids never do."""
    return F.coalesce(F.crc32(key.cast("string").cast("binary")) % folds == fold, F.lit(False))


def score_documents(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Log10 probability of every document; one fifth of them is never learned from."""
    docs = spark.read.parquet(f"{raw_dir}/documents.parquet").select(
        "doc_id", "text", held_out_fold(F.col("doc_id"), 5, 1).alias("held_out")
    )
    model = train(docs.where(~F.col("held_out")))
    return score(docs, model).select(
        "doc_id", "held_out", "n_tokens", "n_known", "train_tokens", "base_score", "score"
    )
