"""Rule-based text quality with DataFrame functions only: repetition, symbols and distance from
what texts of the language usually look like.

A document is compared with its language's reference by the Jensen-Shannon distance between
histograms: over classes of characters, and, from a minimum length on, over common words. The
references are averages over all documents of the language.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cinelake.session import run_dir

SPACE = r"[\x20\x09-\x0D]+"
SYMBOLS = "#*$%&|<>"
LEAST_WORDS = 50
WORDS_FOR_COMMON = 150
CLASS_DISTANCE = 0.25
COMMON_DISTANCE = 0.6

#: Common words by language code.
COMMON_WORDS = {
    "en": ["the", "of", "and", "to", "in", "is", "that", "for", "it", "with", "as", "was", "on", "be", "are"],
    "de": ["der", "die", "und", "in", "den", "von", "zu", "das", "mit", "sich", "des", "auf", "ist", "im", "ein"],
    "fr": ["de", "la", "le", "et", "les", "des", "en", "un", "du", "une", "que", "est", "pour", "qui", "dans"],
    "es": ["de", "la", "que", "el", "en", "y", "a", "los", "se", "del", "las", "un", "por", "con", "no"],
}


def let(value: Column, then) -> Column:
    """``then(value)`` with the value computed once, also where ``then`` uses it within a lambda."""
    return F.get(F.transform(F.array(value), then), 0)


def _count_of(text: Column, letters: str) -> Column:
    """Occurrences of single-byte characters."""
    counts = [F.octet_length(text) - F.octet_length(F.replace(text, F.lit(c), F.lit(""))) for c in letters]
    return sum(counts[1:], counts[0]).cast("bigint")


def _covered_words(words: Column) -> Column:
    """Words that lie in three-word windows found twice or more in the text."""

    def by_place(windows: Column) -> Column:
        ordered = F.sort_array(F.transform(windows, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))
        return let(ordered, repeated)

    def repeated(s: Column) -> Column:
        again = lambda x, k: (F.get(s, k - 1)["h"] == x["h"]) | (F.get(s, k + 1)["h"] == x["h"])
        places = F.transform(s, lambda x, k: F.when(again(x, k), x["i"]))
        return let(F.sort_array(F.filter(places, lambda i: i.isNotNull())), union)

    def union(p: Column) -> Column:
        fresh = F.transform(p, lambda i, k: F.least(F.lit(3), F.coalesce(F.get(p, k + 1) - i, F.lit(3))))
        return F.aggregate(fresh, F.lit(0), lambda total, n: total + n)

    def windows_of(h: Column) -> Column:
        return F.transform(F.slice(h, F.lit(3), F.size(h)), lambda x, i: F.xxhash64(F.get(h, i), F.get(h, i + 1), x))

    def counted(windows: Column) -> Column:
        return F.when(F.size(F.array_distinct(windows)) == F.size(windows), F.lit(0)).otherwise(by_place(windows))

    hashes = F.transform(words, lambda w: F.xxhash64(w))
    return F.when(F.size(words) < 4, F.lit(0)).otherwise(let(hashes, lambda h: let(windows_of(h), counted)))


def measure(docs: DataFrame) -> DataFrame:
    """Counts of each document, with ``classes`` and ``common``: its two histograms.

    Needs ``doc_id``, ``text`` and ``lang``. A null text has no words; a text in a language without
    a list of common words has an empty second histogram.
    """
    text = F.coalesce("text", F.lit(""))
    lists = F.create_map(*[x for lang, words in COMMON_WORDS.items() for x in (F.lit(lang), F.array(*map(F.lit, words)))])
    split = docs.select(
        "doc_id", F.coalesce("lang", F.lit("")).alias("lang"), text.alias("text"),
        F.array_remove(F.split(text, SPACE), "").alias("words"),
    )
    lines = F.filter(F.split("text", "\n"), lambda line: line.rlike(r"[^\x20\x09-\x0D]"))
    counted = split.select(
        "doc_id",
        "lang",
        F.size("words").cast("bigint").alias("n_words"),
        F.char_length(F.array_join("words", "")).cast("bigint").alias("word_chars"),
        _count_of(F.col("text"), SYMBOLS).alias("n_symbols"),
        let(lines, lambda own: F.size(own) - F.size(F.array_distinct(own))).cast("bigint").alias("n_dup_lines"),
        _covered_words(F.col("words")).cast("bigint").alias("n_repeat_words"),
        F.regexp_count("text", F.lit("[A-Z]")).alias("capitals"),
        _count_of(F.col("text"), "0123456789").alias("digits"),
        _count_of(F.col("text"), "!?").alias("cries"),
        _count_of(F.col("text"), ".,;:").alias("stops"),
        let(
            F.concat(F.lit(" "), F.lower(F.array_join("words", "  ")), F.lit(" ")),
            lambda joined: F.transform(
                F.coalesce(F.try_element_at(lists, F.col("lang")), F.array().cast("array<string>")),
                lambda w: (F.octet_length(joined) - F.octet_length(F.replace(joined, F.concat(F.lit(" "), w, F.lit(" ")), F.lit(""))))
                / (F.octet_length(w) + 2),
            ),
        ).alias("common"),
    )
    others = ("n_symbols", "capitals", "digits", "cries", "stops")
    rest = F.col("word_chars") - sum((F.col(c) for c in others[1:]), F.col(others[0]))
    return counted.withColumn("classes", F.array(*[F.col(c).cast("double") for c in others], rest.cast("double"))).drop(*others[1:])


def _shares(histogram: Column) -> Column:
    total = F.aggregate(histogram, F.lit(0.0), lambda a, x: a + x)
    return let(total, lambda n: F.transform(histogram, lambda x: F.when(n > 0, x / n).otherwise(0.0)))


def js_distance(p: Column, q: Column) -> Column:
    """Jensen-Shannon distance (base 2, from 0 to 1) between two arrays of shares."""

    def part(x: Column, y: Column) -> Column:
        toward = lambda a: F.when(a > 0, a * F.log2(2 * a / (x + y))).otherwise(0.0)
        return toward(x) + toward(y)

    total = F.aggregate(F.zip_with(p, q, part), F.lit(0.0), lambda a, x: a + x)
    return F.sqrt(F.greatest(total / 2, F.lit(0.0)))


def judge(measured: DataFrame) -> DataFrame:
    """Add ``base_failed``, both distances and ``kept``.

    The base rules fail texts of few words or mostly repeated ones. Distances are null, and don't
    count against a text, where it is too short or its language has no reference.
    """
    shares = measured.withColumns({"classes": _shares(F.col("classes")), "common": _shares(F.col("common"))})
    average = lambda name, n: F.array(*[F.avg(F.get(name, F.lit(i))) for i in range(n)])
    longest = max(map(len, COMMON_WORDS.values()))
    usual = shares.where(F.col("n_words") >= LEAST_WORDS).groupBy("lang").agg(
        average("classes", 6).alias("usual_classes"), average("common", longest).alias("usual_common")
    )
    failed = (F.col("n_words") < LEAST_WORDS) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))
    enough = (F.col("n_words") >= WORDS_FOR_COMMON) & (F.size("common") > 0)
    # one row for each language code
    return shares.join(F.broadcast(usual), "lang", "left").withColumns({
        "base_failed": failed,
        "class_distance": js_distance(F.col("classes"), F.col("usual_classes")),
        "common_distance": F.when(enough, js_distance(F.col("common"), F.col("usual_common"))),
    }).withColumn(
        "kept",
        ~F.col("base_failed")
        & F.coalesce(F.col("class_distance") <= CLASS_DISTANCE, F.lit(True))
        & F.coalesce(F.col("common_distance") <= COMMON_DISTANCE, F.lit(True)),
    )


def apply_rules(docs: DataFrame) -> DataFrame:
    """Measure each document once, store the counts in a scratch table, and judge them."""
    path = run_dir(docs.sparkSession, "text-counts")
    measure(docs).write.parquet(path)
    return judge(docs.sparkSession.read.parquet(path))


def judge_documents(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Counts and verdict of the quality rules for every document."""
    return apply_rules(spark.read.parquet(f"{raw_dir}/documents.parquet")).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept", "class_distance", "common_distance"
    )
