"""Hot key detection and salted joins to avoid straggler tasks on skewed data."""

import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from txnrisk.sources.storage import checkpoint_as_table

HOT_KEY_ROWS_CONF = "spark.txnrisk.hotKeyRows"
DEFAULT_HOT_KEY_ROWS = 100_000
TASK_ROWS_CONF = "spark.txnrisk.taskRows"
DEFAULT_TASK_ROWS = 200_000
# A key outside the top 10,000 holds at most 0.01% of the rows, and is left unsalted like any non-hot key.
MAX_HOT_KEYS = 10_000
MAX_SALTS = 4_096
MAX_BROADCAST_ROWS = 10_000


@dataclass(frozen=True)
class HotKeys:
    """The skewed values of `column` that need to be split across tasks.

    `salts` has one row per hot key with its number of salt buckets. It has at most `MAX_HOT_KEYS` rows, so it is
    always safe to broadcast. It is None when no key is hot, which keeps skew handling out of the query plan.
    `counted_rows` is the number of rows scanned for hot keys.
    """

    column: str
    salts: DataFrame | None
    counted_rows: int = 0

    def __bool__(self) -> bool:
        return self.salts is not None

    def ordinary_rows(self, df: DataFrame) -> DataFrame:
        return (
            df.join(F.broadcast(self.salts), self.column, "left_anti") if self else df
        )

    def ordinary_rows_by_key(self, df: DataFrame) -> DataFrame:
        """Repartition non-hot rows by key, using more partitions if the session default would make them too large."""
        num_partitions = get_shuffle_partitions_override(
            df.sparkSession, self.counted_rows
        )
        non_hot_rows = self.ordinary_rows(df)
        return (
            non_hot_rows.repartition(num_partitions, self.column)
            if num_partitions
            else non_hot_rows.repartition(self.column)
        )

    def hot_rows(self, df: DataFrame) -> DataFrame:
        return df.join(F.broadcast(self.salts), self.column, "left_semi")


def get_hot_key_threshold(spark: SparkSession) -> int:
    """Return the per-task row limit for a single key or a broadcast lookup table."""
    return int(spark.conf.get(HOT_KEY_ROWS_CONF, str(DEFAULT_HOT_KEY_ROWS)))


def get_shuffle_partitions_override(spark: SparkSession, row_count: int) -> int | None:
    """Return the partition count needed to cap the rows sorted per task, or None if the session default is enough."""
    num_partitions = math.ceil(
        row_count / int(spark.conf.get(TASK_ROWS_CONF, str(DEFAULT_TASK_ROWS)))
    )
    return (
        num_partitions
        if num_partitions > int(spark.conf.get("spark.sql.shuffle.partitions"))
        else None
    )


def find_hot_keys(df: DataFrame, column: str) -> HotKeys:
    """Find hot keys by row count, in one job that reads one column. Pass `df` straight from a scan where possible."""
    spark, key = df.sparkSession, F.col(column)
    threshold = get_hot_key_threshold(spark)
    # Group all non-hot keys under null, which sorts first.
    grouped = (
        df.groupBy(key)
        .count()
        .groupBy(F.when(F.col("count") > threshold, key).alias(column))
    )
    counts = grouped.agg(F.sum("count").alias("count")).orderBy(
        key.isNotNull(), F.desc("count")
    )
    collected_counts = (
        counts.limit(MAX_HOT_KEYS + 1)
        .select("*", _salt_count("count", threshold))
        .toArrow()
    )
    top_keys = collected_counts.drop_columns("count").drop_null().slice(0, MAX_HOT_KEYS)
    salts = spark.createDataFrame(top_keys) if top_keys.num_rows else None
    return HotKeys(column, salts, sum(collected_counts["count"].to_pylist()))


def salted_join(
    facts: DataFrame,
    lookup: DataFrame,
    hot_keys: HotKeys,
    how: str = "inner",
    extra_join_keys: Sequence[str] = (),
    spread_by: str = "transaction_id",
) -> DataFrame:
    """Perform a salted inner, left or left-semi equi-join on `hot_keys.column` and `extra_join_keys`.

    For each hot key, fact rows are salted by a hash of `spread_by` and lookup rows are replicated once per salt.
    Adaptive query execution cannot handle this skew when the lookup side is an aggregate, as most baselines are.
    """
    join_keys = [hot_keys.column, *extra_join_keys]
    if not hot_keys:
        return facts.join(lookup, join_keys, how)
    if how == "left_semi":
        lookup = lookup.select(join_keys).distinct()
    num_salts = F.coalesce("_salts", F.lit(1))
    facts, lookup = (
        side.join(F.broadcast(hot_keys.salts), hot_keys.column, "left")
        for side in (facts, lookup)
    )
    # Hashing the partition ID spreads even duplicate rows and, unlike a random salt, is deterministic across retries.
    salted_facts = facts.withColumn(
        "_salt", F.pmod(F.xxhash64(spread_by, F.spark_partition_id()), num_salts)
    ).drop("_salts")
    replicated_lookup = lookup.withColumn(
        "_salt", F.explode(F.sequence(F.lit(0), num_salts - 1))
    ).drop("_salts")
    return salted_facts.join(replicated_lookup, [*join_keys, "_salt"], how).drop(
        "_salt"
    )


@dataclass(frozen=True)
class Lookup:
    """A lookup table with one narrow row per key, checkpointed to shared storage so its size and hot keys are known."""

    rows: DataFrame
    size: int
    hot: HotKeys

    @classmethod
    def of(cls, df: DataFrame, key: str, uses: str | None = None) -> "Lookup":
        """Build a lookup. `uses` names the column with each key's fact row count; without it, no key counts as hot."""
        df = checkpoint_as_table(df)
        row_count, max_fact_count = df.agg(
            F.count("*"), F.max(uses or F.lit(1))
        ).first()
        needs_salt = min(row_count, max_fact_count or 0) > get_hot_key_threshold(
            df.sparkSession
        )
        return cls(
            df,
            row_count,
            HotKeys(
                key,
                (
                    checkpoint_as_table(_build_salt_table(df, key, uses))
                    if needs_salt
                    else None
                ),
            ),
        )

    def join(self, facts: DataFrame, spread_by: str, how: str = "inner") -> DataFrame:
        """Join `facts` to the lookup, using a broadcast join if the lookup is small and a salted join otherwise."""
        if self.size <= get_hot_key_threshold(facts.sparkSession):
            return facts.join(F.broadcast(self.rows), self.hot.column, how)
        return salted_join(facts, self.rows, self.hot, how, spread_by=spread_by)


def broadcast_if_small(df: DataFrame, max_rows: int = MAX_BROADCAST_ROWS) -> DataFrame:
    """Materialise `df` with a broadcast hint if it has at most `max_rows` rows; otherwise leave it to a shuffle join."""
    head = df.limit(max_rows + 1).toArrow()
    if head.num_rows > max_rows:
        return df
    return F.broadcast(df.sparkSession.createDataFrame(head, df.schema))


def _build_salt_table(
    counts: DataFrame, key_column: str, count_column: str
) -> DataFrame:
    """Build the `HotKeys.salts` table from per-key row counts."""
    threshold = get_hot_key_threshold(counts.sparkSession)
    return (
        counts.filter(F.col(key_column).isNotNull() & (F.col(count_column) > threshold))
        .orderBy(F.desc(count_column))
        .limit(MAX_HOT_KEYS)
        .select(key_column, _salt_count(count_column, threshold))
    )


def _salt_count(count_column: str, rows_per_salt: int) -> Column:
    return F.least(F.ceil(F.col(count_column) / rows_per_salt), F.lit(MAX_SALTS)).alias(
        "_salts"
    )
