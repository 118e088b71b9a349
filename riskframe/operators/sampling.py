"""Class rebalancing and the train/test split.

Upsampling repeats every distressed row ``k`` more times with no randomness:
``pct = round_half_up(100 * (positives / total))`` and ``k = target_pct div pct``.
When there are no positives or ``pct`` exceeds the target, the table is left
as it is; a ``pct`` of 0 with positives present is treated as 1.

The split assigns each row key to a side with a seeded arithmetic hash, so the
side depends on the key and seed only: the same under any partitioning or row
order, and every copy of a key lands on the same side.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskframe.schema import LABEL

DEFAULT_TARGET_PCT = 30
DEFAULT_SEED = 1225
DEFAULT_TEST_FRACTION = 0.3

# Modulus (the Mersenne prime 2^31 - 1) and multiplier of the split hash.
_HASH_MODULUS = 2147483647
_HASH_MULTIPLIER = 48271


def _balance_columns(total: Column, positives: Column, target_pct: int) -> list[Column]:
    pct = F.round(F.lit(100.0) * (positives.cast("double") / F.nullif(total.cast("double"), F.lit(0.0)))).cast("int")
    k = (
        F.when((positives == 0) | (pct > target_pct), F.lit(0))
        .when(pct == 0, F.lit(target_pct))
        .otherwise(F.floor(F.lit(target_pct) / pct).cast("int"))
    )
    return [pct.alias("pct"), k.alias("k")]


def class_balance(df: DataFrame, target_pct: int = DEFAULT_TARGET_PCT, label_col: str = LABEL) -> DataFrame:
    """One row: total, positives, pct, the replication factor k and rows_after."""
    counts = df.agg(
        F.count(F.lit(1)).alias("total"),
        F.count(F.when(F.col(label_col) == 1, 1)).alias("positives"),
    )
    with_k = counts.select("total", "positives", *_balance_columns(F.col("total"), F.col("positives"), target_pct))
    return with_k.withColumn("rows_after", F.col("total") + F.col("k").cast("bigint") * F.col("positives"))


def replication_factor(df: DataFrame, target_pct: int = DEFAULT_TARGET_PCT, label_col: str = LABEL) -> int:
    """k of class_balance as a Python int (one aggregation)."""
    row = class_balance(df, target_pct, label_col).select("k").first()
    return int(row["k"]) if row is not None and row["k"] is not None else 0


def upsample_minority(df: DataFrame, k: int | None = None, target_pct: int = DEFAULT_TARGET_PCT,
                      label_col: str = LABEL) -> DataFrame:
    """Every row with label 1 appears k + 1 times as often; others unchanged.

    Runs as one ``explode`` in the scan's stage: no union, no shuffle.
    """
    if k is None:
        k = replication_factor(df, target_pct, label_col)
    if k <= 0:
        return df
    copies = F.sequence(F.lit(0), F.when(F.col(label_col) == 1, F.lit(k)).otherwise(F.lit(0)))
    return df.withColumn("_copy", F.explode(copies)).drop("_copy")


def split_hash(key: Column, seed: int = DEFAULT_SEED) -> Column:
    """A number in [0, 1) that depends only on the integer key and seed.

    Plain integer arithmetic, reproducible by any SQL engine: the key times the
    seed-th power of 48271, modulo a prime.  As each seed has a factor of its own,
    the splits of different seeds don't depend on each other.
    """
    p = F.lit(_HASH_MODULUS).cast("bigint")
    factor = pow(_HASH_MULTIPLIER, seed, _HASH_MODULUS)
    x = F.pmod(key.cast("bigint"), p) * F.lit(factor).cast("bigint") % p
    return x.cast("double") / float(_HASH_MODULUS)


def side_of(key: Column, seed: int = DEFAULT_SEED, test_fraction: float = DEFAULT_TEST_FRACTION) -> Column:
    """'test' for about ``test_fraction`` of keys, else 'train'."""
    return F.when(split_hash(key, seed) < F.lit(test_fraction), "test").otherwise("train")


def split_train_test(df: DataFrame, key: str = "row_id", seed: int = DEFAULT_SEED,
                     test_fraction: float = DEFAULT_TEST_FRACTION,
                     method: str = "hash") -> tuple[DataFrame, DataFrame]:
    """Disjoint (train, test) sides of ``df``.

    ``method='hash'`` splits by key, independent of partitioning.
    ``method='random'`` uses ``randomSplit`` for tables without a key; its
    result depends on the partitioning.
    """
    if method == "random":
        train, test = df.randomSplit([1.0 - test_fraction, test_fraction], seed)
        return train, test
    side = side_of(F.col(key), seed, test_fraction)
    return df.where(side == "train"), df.where(side == "test")


def assign_sides(df: DataFrame, key: str = "row_id", seed: int = DEFAULT_SEED,
                 test_fraction: float = DEFAULT_TEST_FRACTION) -> DataFrame:
    """One row per distinct key with its ``side``."""
    return df.select(key).distinct().withColumn("side", side_of(F.col(key), seed, test_fraction))
