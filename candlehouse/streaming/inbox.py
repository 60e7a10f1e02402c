"""Read inbox folders as file streams and replay stored tables through them."""

from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from candlehouse.layouts import Layout
from candlehouse.runtime import run_concurrently
from candlehouse.sources.feeds import ENVELOPE_READ_OPTIONS
from candlehouse.sources.files import Folder


@dataclass(frozen=True)
class Inbox:
    """A file stream source with one subfolder per table. `bytes_per_batch` splits a backlog into micro-batches."""

    spark: SparkSession
    root: str
    file_format: str = "parquet"
    bytes_per_batch: int | None = None

    def stream(self, table_spec: Layout) -> DataFrame:
        """Read a table's incoming files as a stream, using its declared schema."""
        reader = (
            self.spark.readStream.format(self.file_format)
            .schema(table_spec.schema)
            .options(**ENVELOPE_READ_OPTIONS)
        )
        if self.bytes_per_batch:
            reader = reader.option("maxBytesPerTrigger", self.bytes_per_batch)
        return reader.load(f"{self.root}/{table_spec.name}", recursiveFileLookup=True)


def process_available_batches(
    stream_df: DataFrame,
    checkpoint_location: str,
    process_batch: Callable[[DataFrame], object],
) -> int:
    """Call `process_batch` on each batch not yet committed in `checkpoint_location`, and return the batch count."""
    processed_batch_ids = []

    def run_batch(batch_df: DataFrame, batch_id: int) -> None:
        process_batch(batch_df)
        processed_batch_ids.append(batch_id)

    writer = stream_df.writeStream.foreachBatch(run_batch).trigger(availableNow=True)
    writer.start(checkpointLocation=checkpoint_location).awaitTermination()
    return len(processed_batch_ids)


def replay_tables(
    spark: SparkSession,
    folder: str,
    tables: Sequence[tuple[Layout, DataFrame]],
    delivery_number: Column,
) -> Iterator[Inbox]:
    """Replay stored tables into a new inbox in `folder`, ordered by each row's `delivery_number`.

    The inbox is yielded after each delivery, and at least once, so that the caller can run a job on it.
    """
    replay_folder = Folder(spark, folder)

    def stage_deliveries(table_spec: Layout, df: DataFrame) -> list[str]:
        replay_folder.make(f"inbox/{table_spec.name}")
        df.withColumn("delivery", delivery_number).write.partitionBy(
            "delivery"
        ).parquet(f"{folder}/held/{table_spec.name}")
        return replay_folder.entries(f"held/{table_spec.name}")

    staged_partitions = run_concurrently(
        spark, *(partial(stage_deliveries, table_spec, df) for table_spec, df in tables)
    )
    staged_numbers = {
        int(partition.removeprefix("delivery="))
        for partitions in staged_partitions
        for partition in partitions
    }
    for number in sorted(staged_numbers or {0}):
        for table_spec, _ in tables:
            partition_path = f"{table_spec.name}/delivery={number}"
            if replay_folder.exists(f"held/{partition_path}"):
                replay_folder.move(f"held/{partition_path}", f"inbox/{partition_path}")
        yield Inbox(spark, f"{folder}/inbox")


def assign_shuffled_deliveries(id_column: str, deliveries: int) -> Column:
    """Assign delivery numbers by hashing `id_column`, so that many rows arrive out of order."""
    return F.pmod(F.hash(id_column), F.lit(deliveries))


def assign_ordered_deliveries(df: DataFrame, id_column: str, deliveries: int) -> Column:
    """Assign delivery numbers in ascending `id_column` order, giving deliveries of roughly equal size."""
    quantiles = [number / deliveries for number in range(1, deliveries + 1)]
    upper_bounds = df.agg(F.percentile_approx(id_column, quantiles)).first()[0] or []
    return sum(
        ((F.col(id_column) > upper_bound).cast("int") for upper_bound in upper_bounds),
        F.lit(0),
    )
