"""Rows that stay in the executors between batches, dealt out by key once."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame

KEPT_APART = 16


class KeptRows:
    """Rows kept from batch to batch, so that a new batch moves only its own rows to meet them.

    All rows must be dealt out the same way, by the same columns to the same number of partitions. They must
    not be computed from rows kept earlier: the plan would double with every batch.
    """

    def __init__(self, apart: int = KEPT_APART):
        self.apart = apart
        self.kept: list[DataFrame] = []

    def keep(self, rows: DataFrame) -> None:
        self.kept.append(rows if rows.is_cached else rows.persist())
        if len(self.kept) > self.apart:
            merged = self.all().persist()
            merged.count()
            self.forget()
            self.kept = [merged]

    def all(self) -> DataFrame:
        return reduce(DataFrame.union, self.kept)

    def forget(self) -> None:
        for rows in self.kept:
            rows.unpersist()
        self.kept = []
