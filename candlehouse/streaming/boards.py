"""Live dashboard tables over the bar stream. Only the earliest ingested copy of a bar counts, in any arrival order."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from candlehouse.functions.dates import in_calendar
from candlehouse.functions.measures import (
    MOVING_AVERAGE_ROWS,
    is_bearish,
    is_bullish,
    trailing_measures,
)
from candlehouse.layouts import BAR_ARCHIVE, BAR_KEY, BY_TRADE_YEAR, Layout
from candlehouse.operators.dedupe import first_per_key
from candlehouse.plans.archive import DELIVERY_ORDER, get_first_copies
from candlehouse.runtime import materialise
from candlehouse.sources.table import Table
from candlehouse.streaming.inbox import Inbox, process_available_batches
from candlehouse.streaming.ledgers import LEDGER_VERSION, update_totals_from_ledger

_BAR_STATE_SCHEMA = "struct<trade_date date, ingestion_timestamp timestamp_ntz, bar_id bigint, close_price double>"
_COUNTED_COLUMNS = {
    "sector": "string",
    "open_price": "double",
    "close_price": "double",
    "trade_volume": "bigint",
}
_COUNTED_COPY_SCHEMA = f"struct<{', '.join(f'{name} {sql_type}' for name, sql_type in _COUNTED_COLUMNS.items())}>"

LATEST_MEASURES = Layout(
    "latest_measures",
    {
        "symbol": "string",
        "trade_date": "date",
        "close_price": "double",
        "moving_avg": "double",
        "daily_return": "double",
        "recent_bars": f"array<{_BAR_STATE_SCHEMA}>",
    },
    ("symbol",),
)
COUNTED_BARS = Layout(
    "counted_bars",
    {**BAR_ARCHIVE.columns, "sector": "string", "displaced": _COUNTED_COPY_SCHEMA},
    ("bar_id",),
    BY_TRADE_YEAR,
)
SECTOR_TOTALS = Layout(
    "monthly_sector_totals",
    {
        "sector": "string",
        "month_start": "date",
        **dict.fromkeys(
            (
                "bars",
                "bullish_bars",
                "bearish_bars",
                "total_volume",
                "bars_with_volume",
            ),
            "bigint",
        ),
        LEDGER_VERSION: "string",
    },
    ("sector", "month_start"),
)


def update_latest_measures(inbox: Inbox, folder: str) -> None:
    """Update the table in `folder` with each symbol's latest close, moving average and daily return.

    The table also serves as the stream's state. It retains each symbol's seven latest trade dates, since older
    dates can no longer affect the result.
    """
    measures_table = Table(inbox.spark, folder, LATEST_MEASURES)
    state_columns = ["trade_date", *DELIVERY_ORDER, "close_price"]

    def process_batch(batch_df: DataFrame) -> None:
        deduplicated_df = get_first_copies(
            measures_table.read()
            .select("symbol", F.inline("recent_bars"))
            .unionByName(batch_df)
        )
        recency_rank = F.row_number().over(
            Window.partitionBy("symbol").orderBy(F.desc("trade_date"))
        )
        recent_df = deduplicated_df.withColumn("age", recency_rank).filter(
            F.col("age") <= MOVING_AVERAGE_ROWS
        )
        recent_bars = F.sort_array(
            F.collect_list(F.struct(*state_columns)), asc=False
        ).alias("recent_bars")
        state_df = recent_df.groupBy("symbol").agg(recent_bars)
        latest_df = state_df.withColumn("latest_bar", F.get("recent_bars", 0)).select(
            "*", "latest_bar.*"
        )
        measures_table.replace(
            latest_df.withColumns(trailing_measures(F.col("recent_bars.close_price")))
        )

    valid_df = inbox.stream(BAR_ARCHIVE).filter(
        "trade_date <= to_date(ingestion_timestamp)"
    )
    process_available_batches(
        valid_df.select("symbol", *state_columns),
        f"{measures_table.path}.progress",
        process_batch,
    )


def update_sector_totals(inbox: Inbox, companies: DataFrame, folder: str) -> None:
    """Update the table in `folder` with bar counts and volume per sector and month.

    A ledger records each copy that was the earliest known for its bar on arrival. If an earlier copy arrives late,
    its entry also records the copy it supersedes. Each batch is joined only to the entries for its own bars, and
    the totals are updated by adding its earliest copies and retracting the superseded ones.
    """
    ledger = Table(inbox.spark, folder, COUNTED_BARS)
    totals_table = Table(inbox.spark, folder, SECTOR_TOTALS)

    def process_batch(batch_df: DataFrame) -> None:
        incoming_df = materialise(
            get_first_copies(batch_df).join(
                companies.select("symbol", "sector"), "symbol"
            )
        )
        delivery_order = F.struct(*DELIVERY_ORDER)
        counted_df = first_per_key(
            ledger.read_near(incoming_df, BAR_KEY), BAR_KEY, DELIVERY_ORDER
        )
        existing_df = counted_df.select(
            *BAR_KEY,
            delivery_order.alias("rival"),
            F.struct(*_COUNTED_COLUMNS).alias("displaced"),
        )
        is_earliest = F.isnull("rival") | (delivery_order < F.col("rival"))
        ledger.append(
            ledger.clustered(
                incoming_df.join(existing_df, list(BAR_KEY), "left").filter(is_earliest)
            )
        )
        update_totals_from_ledger(ledger, totals_table, _compute_sector_deltas)

    process_available_batches(
        inbox.stream(BAR_ARCHIVE).filter(in_calendar("trade_date")),
        f"{totals_table.path}.progress",
        process_batch,
    )


def read_sector_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Read the totals in `folder` without internal columns. `total_volume` is null where no bar has a volume."""
    totals_df = Table(spark, folder, SECTOR_TOTALS).read().filter("bars > 0")
    volume_or_null = F.expr("if(bars_with_volume > 0, total_volume, NULL)")
    return totals_df.withColumn("total_volume", volume_or_null).drop(
        "bars_with_volume", LEDGER_VERSION
    )


def _compute_sector_deltas(entries: DataFrame) -> DataFrame:
    additions_df = entries.selectExpr("trade_date", *_COUNTED_COLUMNS, "1 AS sign")
    retractions_df = entries.filter("displaced IS NOT NULL").selectExpr(
        "trade_date", "displaced.*", "-1 AS sign"
    )
    count_conditions = {
        "bullish_bars": is_bullish(),
        "bearish_bars": is_bearish(),
        "bars_with_volume": ~F.isnull("trade_volume"),
    }
    return additions_df.union(retractions_df).select(
        "sector",
        F.trunc("trade_date", "month").alias("month_start"),
        F.col("sign").alias("bars"),
        F.expr("sign * trade_volume AS total_volume"),
        *(
            (F.col("sign") * condition.cast("int")).alias(name)
            for name, condition in count_conditions.items()
        ),
    )
