"""Build document keys that tolerate null or duplicate ids, and filter documents by those keys."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from candlehouse.llm.scratch import broadcast_if_small

KEY_TYPE = "struct<no_id: boolean, doc_id: bigint, text_hash: bigint>"


def document_key() -> Column:
    """Build the composite `key` column from the id and text hash. It sorts by id, with nulls last."""
    return F.struct(
        F.isnull("doc_id").alias("no_id"),
        F.col("doc_id").cast("bigint").alias("doc_id"),
        F.xxhash64(F.coalesce("text", F.lit(""))).alias("text_hash"),
    ).alias("key")


def exclude_by_keys(documents: DataFrame, keys: DataFrame) -> DataFrame:
    """Anti-join the documents against the materialized table `keys`, preserving all columns."""
    return (
        _pack_with_key(documents)
        .join(broadcast_if_small(keys.select("key")), "key", "left_anti")
        .select("row.*")
    )


def select_one_per_key(documents: DataFrame, keys: DataFrame) -> DataFrame:
    """Return one document per key in the materialized table `keys`, choosing the row whose JSON sorts first."""
    matched = _pack_with_key(documents).join(
        broadcast_if_small(keys.select("key")), "key", "left_semi"
    )
    return (
        matched.groupBy("key")
        .agg(F.min_by("row", F.to_json("row")).alias("row"))
        .select("row.*")
    )


def _pack_with_key(documents: DataFrame) -> DataFrame:
    """Nest each row in a struct next to its key, to avoid name collisions with a job's own columns."""
    return documents.select(F.struct("*").alias("row"), document_key())
