"""Dimension lookups that handle large dimensions and skewed join keys."""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Any key outside the 1,000 most frequent holds under 0.1% of the rows and is joined without salting.
_MAX_SALTED_KEYS = 1_000
# Keep salt buckets well below the average partition size, so several can share a partition without causing skew.
_SPLITS_PER_PARTITION = 16


def join_dimension(
    df: DataFrame, dimension: DataFrame, join_keys: Sequence[str], salt_by: str
) -> DataFrame:
    """Left-join `df` to `dimension` on `join_keys`.

    The dimension is broadcast if it fits within the session's broadcast threshold. Otherwise a salted shuffle join
    distributes each hot key, including null, across several tasks by hashing the `salt_by` column.
    """
    if _can_broadcast(dimension):
        return df.join(F.broadcast(dimension), list(join_keys), "left")
    salt_count = _compute_salt_counts(df, join_keys)
    salted = df.withColumn("_salt", F.pmod(F.hash(salt_by), salt_count))
    replicated = dimension.withColumn(
        "_salt", F.explode(F.sequence(F.lit(0), salt_count - 1))
    )
    return salted.join(replicated, [*join_keys, "_salt"], "left").drop("_salt")


def _can_broadcast(dimension: DataFrame) -> bool:
    plan = dimension._jdf.queryExecution().optimizedPlan()
    return (
        int(str(plan.stats().sizeInBytes())) <= plan.conf().autoBroadcastJoinThreshold()
    )


def _compute_salt_counts(df: DataFrame, join_keys: Sequence[str]) -> Column:
    """Return the number of salt buckets per key. Keys are matched by hash, as a collision only causes extra salting."""
    string_keys_sql = ", ".join(f"string({name})" for name in join_keys)
    hash_sql = f"xxhash64({string_keys_sql})"
    top_key_counts = dict(
        df.rollup(F.expr(hash_sql))
        .count()
        .orderBy(F.desc("count"))
        .take(_MAX_SALTED_KEYS + 1)
    )
    num_partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    bucket_size = math.ceil(
        top_key_counts.pop(None, 0) / (num_partitions * _SPLITS_PER_PARTITION)
    )
    salt_counts = {
        f"{key_hash}L": math.ceil(count / bucket_size)
        for key_hash, count in top_key_counts.items()
        if count > bucket_size
    }
    if not salt_counts:
        return F.lit(1)
    map_entries = ", ".join(
        f"{key_hash}, {count}" for key_hash, count in salt_counts.items()
    )
    return F.expr(
        f"if({hash_sql} IN ({', '.join(salt_counts)}), map({map_entries})[{hash_sql}], 1)"
    )
