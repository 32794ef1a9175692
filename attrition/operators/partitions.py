"""Shares of a table that fit into a task's memory.

Spark merges small shuffled partitions by their compressed size, which says
little about the memory that sorting and grouping their rows takes.  Steps that
do much of both ask for a number of partitions that follows the rows instead.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame

ROWS_PER_TASK = 250_000


def in_small_parts(rows: DataFrame, size: int, *keys: str) -> DataFrame:
    """``rows``, about ``size`` of them, dealt by ``keys`` so that a task gets
    about ``ROWS_PER_TASK``."""
    least = rows.sparkSession.sparkContext.defaultParallelism
    return rows.repartition(max(least, math.ceil(size / ROWS_PER_TASK)), *keys)


def in_even_parts(rows: DataFrame, size: int) -> DataFrame:
    """``rows``, about ``size`` of them, in equal shares, as many as all cores
    finish together.  For steps that go over the same rows again and again: one
    share too many would leave most cores waiting each time.  What fits into one
    task stays where it is."""
    if size <= ROWS_PER_TASK:
        return rows
    cores = rows.sparkSession.sparkContext.defaultParallelism
    return rows.repartition(cores * math.ceil(size / (cores * ROWS_PER_TASK)))
