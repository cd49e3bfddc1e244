"""Backfill a new streaming job from stored tables."""

from functools import partial
from itertools import pairwise

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, percentile_approx

from vitrine.session import run_concurrently
from vitrine.streaming.base import StreamJob
from vitrine.streaming.inbox import Inbox
from vitrine.streaming.setups import StreamPlaces, StreamSetup

BACKFILL_BATCHES = 3

# The column that defines each raw table's arrival order.
ARRIVAL_ORDER_COLUMNS = {
    "api_pages": "page_id",
    "competitor_files": "file_id",
    "marketplace_lines": "line_no",
    "order_docs": "seq",
    "order_facts": "inserted_at",
}


def split_by_arrival_order(
    df: DataFrame, arrival_column: str, num_splits: int
) -> list[DataFrame]:
    """Split ``df`` into ``num_splits`` consecutive ranges of similar size. Ties on ``arrival_column`` stay together."""
    quantiles = [i / num_splits for i in range(num_splits)]
    bounds_as_strings = percentile_approx(arrival_column, quantiles, 100).cast(
        "array<string>"
    )
    lower_bounds = df.agg(bounds_as_strings).first()[0] or [None] * num_splits
    bound_conditions = [
        col(arrival_column) >= lit(bound).cast(df.schema[arrival_column].dataType)
        for bound in lower_bounds[1:]
    ]
    return [
        df.filter(meets_lower & ~meets_upper)
        for meets_lower, meets_upper in pairwise(
            [lit(True), *bound_conditions, lit(False)]
        )
    ]


def backfill(
    setup: StreamSetup,
    inbox_folder: str,
    context: StreamPlaces,
    num_batches: int = BACKFILL_BATCHES,
) -> StreamJob:
    """Replay the source tables through the job's inboxes in arrival order, and return the job.

    For each batch, the job is rebuilt and restarted from its checkpoint, as it would be in a scheduled run.
    """
    spark = context.warehouse.spark

    def stage_batches(inbox: Inbox) -> list[str]:
        batch_dfs = split_by_arrival_order(
            context.source.read(inbox.table),
            ARRIVAL_ORDER_COLUMNS[inbox.table],
            num_batches,
        )
        return run_concurrently(
            spark, *[partial(inbox.prepare, df) for df in batch_dfs]
        )

    inboxes = [Inbox(spark, inbox_folder, table) for table in setup.tables]
    for delivery_ids in zip(*map(stage_batches, inboxes)):
        for inbox, delivery_id in zip(inboxes, delivery_ids):
            inbox.release(delivery_id)
        job = setup.on_inboxes(inbox_folder, context)
        job.catch_up()
    return job
