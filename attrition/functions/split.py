"""Reproducible train/test assignment from a hash of the key.

A seeded ``rand()`` depends on how rows are partitioned, so the same customer
could change split between runs or cluster sizes.  Hashing the key gives every
customer the same draw on any engine: the first 8 hex digits of
``md5('<seed>:<customer_id>')`` read as an integer and divided by 2^32.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def split_draw(key="customer_id", seed: int = 42) -> Column:
    k = F.col(key) if isinstance(key, str) else key
    text = F.concat(F.lit(f"{seed}:"), k.cast("string"))
    top = F.conv(F.substring(F.md5(text), 1, 8), 16, 10).cast("long")
    return top.cast("double") / F.lit(4294967296.0)


def split_label(key="customer_id", train_fraction: float = 0.8, seed: int = 42, method: str = "hash") -> Column:
    """``train`` when the draw is at most ``train_fraction``, else ``test``.

    ``method="hash"`` draws from the key (stable everywhere); ``"rand"`` uses
    Spark's seeded ``rand``, whose draws depend on the input partitioning.
    """
    if method == "hash":
        draw = split_draw(key, seed)
    elif method == "rand":
        draw = F.rand(seed)
    else:
        raise ValueError(f"unknown split method {method!r}")
    return F.when(draw <= F.lit(train_fraction), F.lit("train")).otherwise(F.lit("test"))
