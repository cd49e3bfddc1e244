"""Reconciliation of the order listing with the fetched order documents.

Documents come from the first fetch pass (``retry_round`` 0) and from retries for orders that were still
missing. A ledger with one row per listed order tracks their fetch status.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    call_function,
    coalesce,
    col,
    count,
    count_if,
    inline,
    lit,
    row_number,
    struct,
)

from vitrine.functions.numbers import list_length, zero_if_null
from vitrine.operators.joins import lookup_join, salted_join
from vitrine.operators.running import with_row_number
from vitrine.schemas import MONEY_TOTAL, ORDER_SUMMARY
from vitrine.scratch import materialize
from vitrine.shop.orders import filter_with_order_number
from vitrine.sources import api

MAX_RETRY_ROUND = 5
BLOCK_SIZE = 500


def _has_uri() -> Column:
    return coalesce(col("resource_uri") != "", lit(False))


def parse_order_summaries(pages: DataFrame, strict: bool = False) -> DataFrame:
    """Parse the order listing records, keeping duplicates."""
    return api.parse_endpoint_records(
        pages, api.ORDERS_ENDPOINT, ORDER_SUMMARY, strict
    ).drop("endpoint")


def union_fetched_documents(
    first_pass: DataFrame, recovered: DataFrame, max_round: int = MAX_RETRY_ROUND
) -> DataFrame:
    """Union the first-pass documents with those from retries up to ``max_round``, tagged by ``retry_round``."""
    within_retry_limit = recovered.filter(col("retry_round").between(1, max_round))
    return first_pass.withColumn("retry_round", lit(0)).unionByName(within_retry_limit)


def build_order_ledger(summaries: DataFrame, documents: DataFrame) -> DataFrame:
    """Return one row per listed order, with a ``fetchable`` flag and the ``retry_round`` that first fetched it."""
    occurrences = summaries.select("numero", _has_uri().alias("fetchable")).unionByName(
        documents.select("numero", "retry_round"), allowMissingColumns=True
    )
    orders = (
        filter_with_order_number(occurrences)
        .groupBy("numero")
        .agg(
            bool_or("fetchable").alias("fetchable"),
            F.min("retry_round").alias("retry_round"),
        )
    )
    return orders.filter(col("fetchable").isNotNull())


def collected_documents(documents: DataFrame, ledger: DataFrame) -> DataFrame:
    """Return the documents of each order listed with a URI, from the round that first fetched it."""
    return lookup_join(
        documents, ledger.filter("fetchable"), ["numero", "retry_round"], "left_semi"
    )


def find_missing_orders(ledger: DataFrame) -> DataFrame:
    """Return the order numbers that are listed but have no document."""
    return ledger.filter(col("retry_round").isNull()).select("numero")


def get_pending_summaries(summaries: DataFrame, ledger: DataFrame) -> DataFrame:
    """Return the listing records of the orders to retry."""
    pending = lookup_join(
        summaries, find_missing_orders(ledger), ["numero"], "left_semi"
    )
    return pending.select("page_id", "record_pos", "numero", "resource_uri")


def summarize_ledger(ledger: DataFrame) -> DataFrame:
    """Return a single row counting the distinct orders listed, fetched, and missing before and after recovery."""
    fetch_round = col("retry_round")
    return ledger.agg(
        count("*").alias("listed"),
        count(fetch_round).alias("fetched"),
        count_if(~fetch_round.eqNullSafe(0)).alias("missing_before_recovery"),
        count_if(fetch_round.isNull()).alias("missing"),
    )


def compute_recovery_progress(
    ledger: DataFrame, max_round: int = MAX_RETRY_ROUND
) -> DataFrame:
    """Count the orders fetched and still missing per round. Retry rounds with no pending orders are omitted."""
    fetch_round = coalesce("retry_round", lit(max_round + 1))
    round_counts = [
        struct(
            lit(round_no).alias("retry_round"),
            count_if(fetch_round >= round_no).alias("missing_before"),
            count_if(fetch_round == round_no).alias("found_orders"),
            count_if(fetch_round > round_no).alias("missing_after"),
        )
        for round_no in range(max_round + 1)
    ]
    progress = ledger.agg(array(*round_counts).alias("passes")).select(inline("passes"))
    return progress.filter((col("retry_round") == 0) | (col("missing_before") > 0))


def assign_blocks(summaries: DataFrame, block_size: int = BLOCK_SIZE) -> DataFrame:
    """Split the listing, in page order, into consecutive blocks numbered from 1."""
    numbered = with_row_number(summaries, ["page_offset", "page_id", "record_pos"])
    block_no = call_function("div", col("position") - 1, lit(block_size)) + 1
    return numbered.select(block_no.alias("block_no"), "numero", "resource_uri")


def join_block_documents(
    blocks: DataFrame, documents: DataFrame, mark_first: bool = False
) -> DataFrame:
    """Join each block's requests to their documents. An order listed twice returns its documents twice.

    With ``mark_first``, ``is_first`` flags the rows of each order's first request, so each document is flagged once.
    """
    requests = blocks.filter(_has_uri()).select("block_no", "numero")
    if mark_first:
        requests = materialize(_with_first_request_flag(requests))
    return salted_join(
        documents, requests, "numero", spread_by="seq", shuffle=mark_first
    )


def _with_first_request_flag(requests: DataFrame) -> DataFrame:
    # Rank within blocks first to limit skew: each partition of the second window has at most one row per block.
    rank_in_block = row_number().over(
        Window.partitionBy("numero", "block_no").orderBy("block_no")
    )
    rank_across_blocks = row_number().over(
        Window.partitionBy("numero", "in_block").orderBy("block_no")
    )
    is_first = (col("in_block") == 1) & (rank_across_blocks == 1)
    return (
        filter_with_order_number(requests)
        .withColumn("in_block", rank_in_block)
        .withColumn("is_first", is_first)
        .drop("in_block")
    )


def compute_block_totals(blocks: DataFrame, archived: DataFrame) -> DataFrame:
    """Return each block's summary count with its archived document count, item count and total value."""
    combined = blocks.select("block_no", lit(1).alias("summary")).unionByName(
        archived.select(
            "block_no", list_length(col("itens")).alias("items"), "valor_total"
        ),
        allowMissingColumns=True,
    )
    return combined.groupBy("block_no").agg(
        count("summary").alias("summary_count"),
        count("items").alias("doc_count"),
        zero_if_null(F.sum("items")).alias("item_count"),
        zero_if_null(F.sum("valor_total")).cast(MONEY_TOTAL).alias("valor_total"),
    )
