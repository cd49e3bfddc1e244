"""The extract job: build the collected order documents from listing pages and fetched responses."""

import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame

from vitrine.schemas import ORDER_NUMBER
from vitrine.scratch import materialize, materialize_all
from vitrine.session import run_concurrently
from vitrine.shop import recovery
from vitrine.sources import api
from vitrine.sources.archive import OrderArchive
from vitrine.sources.datasets import replace_dataset
from vitrine.sources.raw import RawSource

log = logging.getLogger(__name__)

# Datasets in the job's output folder.
COLLECTED_ORDERS = "collected_orders"
PENDING_ORDERS = "pending_orders"
QUARANTINED_PAGES = "quarantined_pages"
QUARANTINED_RESPONSES = "quarantined_responses"


@dataclass(frozen=True)
class OrderCounts:
    """Distinct order counts at each stage of an extract."""

    listed: int
    fetched: int
    missing_before_recovery: int
    missing: int


def quarantine_pages(pages: DataFrame, folder: str) -> DataFrame:
    """Quarantine pages that contain no usable JSON, with their body and rejection reason."""
    return replace_dataset(api.bad_pages(pages), folder, QUARANTINED_PAGES)


def quarantine_responses(responses: DataFrame, folder: str) -> DataFrame:
    """Quarantine retry responses that contain no order, with their body and rejection reason."""
    return replace_dataset(
        api.get_rejected_responses(responses), folder, QUARANTINED_RESPONSES
    )


def archive_blocks(
    summaries: DataFrame,
    documents: DataFrame,
    folder: str,
    block_size: int = recovery.BLOCK_SIZE,
    keep: bool = False,
) -> tuple[DataFrame, DataFrame]:
    """Overwrite the JSON archive of first-pass documents. Return the summaries and archived documents by block.

    With ``keep``, the returned documents are materialized to avoid recomputing the join, and ``is_first`` flags
    one row per document.
    """
    blocks = recovery.assign_blocks(summaries, block_size)
    archived = recovery.join_block_documents(blocks, documents, mark_first=keep)
    if keep:
        archived = materialize(archived)
    OrderArchive(documents.sparkSession, folder).replace(archived)
    return blocks, archived


def get_fetched_order_numbers(source: RawSource) -> DataFrame:
    """Return ``numero`` and ``retry_round`` for every fetched document, without parsing the full schema."""
    recovered = api.order_documents(source.read("order_retries"), ORDER_NUMBER).select(
        "numero", "retry_round"
    )
    return recovery.union_fetched_documents(
        source.read("order_docs").select("numero"), recovered
    )


def _write_pending_orders(
    summaries: DataFrame, ledger: DataFrame, folder: str
) -> DataFrame:
    return replace_dataset(
        recovery.get_pending_summaries(summaries, ledger), folder, PENDING_ORDERS
    )


def _report_order_counts(ledger: DataFrame) -> OrderCounts:
    counts = OrderCounts(**recovery.summarize_ledger(ledger).first().asDict())
    log.info("%s", counts)
    return counts


def extract_orders(
    source: RawSource,
    folder: str,
    block_size: int | None = recovery.BLOCK_SIZE,
    strict: bool = False,
) -> tuple[DataFrame, OrderCounts]:
    """Write the documents of all listed orders as one nested dataset, and quarantine unparseable input.

    Orders that are still missing are written as pending for the next fetch. First-pass documents are archived
    unless ``block_size`` is None. A rerun overwrites the job's datasets in ``folder``. With ``strict``, a bad
    page fails the job before anything is overwritten.
    """
    pages = source.read("api_pages")
    responses = source.read("order_retries")
    first_pass = source.read("order_docs")
    summaries, recovered = materialize_all(
        recovery.parse_order_summaries(pages, strict), api.order_documents(responses)
    )
    documents = recovery.union_fetched_documents(first_pass, recovered)
    ledger = materialize(recovery.build_order_ledger(summaries, documents))

    def archive_and_collect() -> DataFrame:
        if not block_size:
            return recovery.collected_documents(documents, ledger)
        # The archive holds exactly the first-pass documents to collect, so only retries need the ledger lookup.
        _, archived = archive_blocks(
            summaries, first_pass, folder, block_size, keep=True
        )
        retried = recovery.collected_documents(
            documents.filter("retry_round > 0"), ledger
        )
        return recovery.union_fetched_documents(
            archived.filter("is_first").select(*first_pass.columns), retried
        )

    collected, counts, *_ = run_concurrently(
        pages.sparkSession,
        lambda: replace_dataset(archive_and_collect(), folder, COLLECTED_ORDERS),
        lambda: _report_order_counts(ledger),
        lambda: quarantine_pages(pages, folder),
        lambda: quarantine_responses(responses, folder),
        lambda: _write_pending_orders(summaries, ledger, folder),
    )
    return collected, counts


def reconcile(source: RawSource, folder: str) -> tuple[DataFrame, OrderCounts]:
    """Write only the pending orders for the next fetch: the listing records that still have no document."""
    summaries, fetched = materialize_all(
        recovery.parse_order_summaries(source.read("api_pages")),
        get_fetched_order_numbers(source),
    )
    ledger = materialize(recovery.build_order_ledger(summaries, fetched))
    return _write_pending_orders(summaries, ledger, folder), _report_order_counts(
        ledger
    )
