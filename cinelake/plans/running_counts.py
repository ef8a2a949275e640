"""Events, completions and distinct viewers per key, kept current while batches arrive.

``batch=<b>`` holds the (key, user) pairs of batch ``b`` with their events and completions. That is all
the state on disk: a new run reads it once. From then on the pairs seen so far stay in the executors,
dealt out by pair, and the counts so far are carried along, so a batch shuffles its own pairs and one
row per key, not the pairs of all batches before it.

A batch taken in again replaces its folder, and everything is counted anew from the folders.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cinelake.functions.kept import KeptRows
from cinelake.session import path_exists

KEY = ("no_key", "key")  # a key that is NULL counts as one of its own
PAIR = (*KEY, "user_id")
PAIR_SCHEMA = "no_key boolean, key bigint, user_id bigint, events bigint, completes bigint"


class RunningCounts:
    """Counts per key over all batches under ``root``; ``forget`` frees what it keeps in the executors."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark, self.root = spark, root
        self.pairs = KeptRows()
        self.totals: DataFrame | None = None
        self.counted_anew = False  # whether the last batch had all batches counted again

    def forget(self) -> None:
        self.pairs.forget()
        self.totals = None

    def add(self, events: DataFrame, key: Column, label: str) -> DataFrame:
        """Take in a batch; ``key`` is a bigint of its events.

        Returns ``(key, events, completes, viewers, changed)`` for every key seen so far; ``changed`` tells
        whether the batch may have changed the counts.
        """
        path = f"{self.root}/batch={label}"
        if path_exists(self.spark, path):
            self.forget()
        pairs = events.groupBy(key.isNull().alias("no_key"), F.coalesce(key, F.lit(0)).alias("key"), "user_id").agg(
            F.count(F.lit(1)).alias("events"), F.count_if(F.col("event_type") == F.lit("complete")).alias("completes")
        )
        pairs.write.mode("overwrite").parquet(path)
        sums = [F.sum(c).alias(c) for c in ("events", "completes")]
        partitions = int(self.spark.conf.get("spark.sql.shuffle.partitions"))
        self.counted_anew = self.totals is None
        stored = self.spark.read.schema(PAIR_SCHEMA).parquet(self.root if self.counted_anew else path)
        dealt = stored.select(*PAIR, "events", "completes").repartition(partitions, *PAIR).persist()
        if self.counted_anew:
            met = dealt.groupBy(*PAIR).agg(*sums).withColumn("new", F.col("user_id").isNotNull())
        else:
            known = self.pairs.all().select(*PAIR, F.lit(True).alias("known"))
            # The batch is the side held in memory; the pairs kept so far stream past it, some more than once.
            met = dealt.hint("shuffle_hash").join(known, list(PAIR), "left").groupBy(*PAIR).agg(
                F.max("events").alias("events"),
                F.max("completes").alias("completes"),
                (F.max("known").isNull() & F.col("user_id").isNotNull()).alias("new"),
            ).persist()
        # As few tasks as keep all cores busy: each writes a file for every partition of the keys.
        few = met.coalesce(self.spark.sparkContext.defaultParallelism)
        counts = few.groupBy(*KEY).agg(*sums, F.count_if("new").alias("viewers")).withColumn("changed", F.lit(True))
        if self.totals is not None:
            both = counts.union(self.totals.withColumn("changed", F.lit(False)))
            counts = both.groupBy(*KEY).agg(*sums, F.sum("viewers").alias("viewers"), F.max("changed").alias("changed"))
        self.totals = counts.checkpoint()
        met.unpersist()
        self.pairs.keep(dealt)  # not ``met``, which builds on what was kept before
        return self.totals.select(F.when(~F.col("no_key"), F.col("key")).alias("key"), "events", "completes", "viewers", "changed")
