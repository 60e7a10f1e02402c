"""Incrementally load incoming series responses into staging and the warehouse."""

from pyspark.sql import DataFrame

from candlehouse.layouts import SERIES_RESPONSES
from candlehouse.plans.backlog import load_from_staged_bars
from candlehouse.plans.landing import stage_bars
from candlehouse.plans.payloads import stage_payloads
from candlehouse.sources.stores import Staging, Warehouse
from candlehouse.streaming.inbox import Inbox, process_available_batches


def stage_new_responses(inbox: Inbox, staging: Staging, progress_folder: str) -> None:
    """Stage new payloads. They are deduplicated against the staging store itself, so that state never expires."""
    process_available_batches(
        inbox.stream(SERIES_RESPONSES),
        progress_folder,
        lambda batch_df: stage_payloads(batch_df, staging),
    )


def load_new_responses(
    inbox: Inbox, staging: Staging, warehouse: Warehouse, progress_folder: str
) -> None:
    """Stage each batch of responses and insert the resulting facts.

    Also loads pending bars, even if there are no new responses: those that another job staged but did not load,
    and those whose company record has since arrived.
    """

    def stage_and_load_bars() -> None:
        stage_bars(staging)
        load_from_staged_bars(staging, warehouse)

    def process_batch(batch_df: DataFrame) -> None:
        stage_payloads(batch_df, staging)
        stage_and_load_bars()

    if not process_available_batches(
        inbox.stream(SERIES_RESPONSES), progress_folder, process_batch
    ):
        stage_and_load_bars()
