"""Change detection and surrogate key generation for incoming rows."""

from collections.abc import Collection, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def detect_changes(
    existing: DataFrame,
    incoming: DataFrame,
    key_cols: Sequence[str],
    value_cols: Collection[str],
) -> DataFrame:
    """Return incoming rows that are new or changed, using a null-safe comparison of `value_cols`.

    Both inputs must have one row per key. Adds `action` ('inserted' or 'updated') and the existing row's other columns.
    """
    packed = existing.withColumn("_stored", F.struct(*value_cols)).drop(*value_cols)
    changed = incoming.join(packed, list(key_cols), "left").filter(
        ~F.col("_stored").eqNullSafe(F.struct(*value_cols))
    )
    return changed.withColumn(
        "action", F.expr("if(_stored IS NULL, 'inserted', 'updated')")
    ).drop("_stored")


def generate_ids_above(max_id: int) -> Column:
    """Generate unique ids above `max_id` without a shuffle. They have gaps and are non-deterministic until written."""
    return F.monotonically_increasing_id() + (max_id + 1)


def union_with_new_flag(existing: DataFrame, inserted: DataFrame) -> DataFrame:
    """Union existing and inserted rows, flagging the inserted ones with `is_new`."""
    return existing.withColumn("is_new", F.lit(False)).unionByName(
        inserted.withColumn("is_new", F.lit(True))
    )
