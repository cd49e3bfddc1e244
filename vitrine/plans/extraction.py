"""Queries on the shop API's pages and responses."""

from pyspark.sql import DataFrame, SparkSession

from vitrine.jobs import extract
from vitrine.scratch import materialize, create_scratch_folder
from vitrine.shop import recovery
from vitrine.shop.orders import summarize_documents
from vitrine.sources import api
from vitrine.sources.archive import OrderArchive
from vitrine.sources.raw import ParquetTables, read_table


def scan_paged_json(
    spark: SparkSession, data_dir: str, strict: bool = False
) -> DataFrame:
    """Return the records of all listing pages. Invalid pages are quarantined, or fail the query if ``strict``."""
    pages = read_table(spark, data_dir, "api_pages")
    extract.quarantine_pages(pages, create_scratch_folder(spark))
    return api.record_index(pages, strict)


def page_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each requested page as full, short, empty or missing."""
    return api.check_page_completeness(read_table(spark, data_dir, "api_pages"))


def parse_order_responses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise every order returned by a retry, and quarantine all other responses."""
    responses = read_table(spark, data_dir, "order_retries")
    extract.quarantine_responses(responses, create_scratch_folder(spark))
    return summarize_documents(api.order_documents(responses))


def fetch_failures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count failed requests by month, request type, HTTP status and reason."""
    return api.count_failures(
        read_table(spark, data_dir, "api_pages"),
        read_table(spark, data_dir, "order_retries"),
    )


def order_extract(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the extract job and list the documents it collected."""
    documents, _ = extract.extract_orders(
        ParquetTables(spark, data_dir), create_scratch_folder(spark)
    )
    return summarize_documents(documents).select(
        "retry_round",
        "seq",
        "numero",
        "data_criacao",
        "id_cliente",
        "valor_total",
        "item_count",
    )


def reconcile_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the listing records whose order still has no document after recovery."""
    pending, _ = extract.reconcile(
        ParquetTables(spark, data_dir), create_scratch_folder(spark)
    )
    return pending


def _load_order_ledger(spark: SparkSession, data_dir: str) -> DataFrame:
    source = ParquetTables(spark, data_dir)
    return recovery.build_order_ledger(
        recovery.parse_order_summaries(source.read("api_pages")),
        extract.get_fetched_order_numbers(source),
    )


def missing_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distinct order numbers that were listed but never successfully fetched."""
    return recovery.find_missing_orders(_load_order_ledger(spark, data_dir))


def load_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the distinct orders that were listed, fetched, and missing before and after recovery."""
    return recovery.summarize_ledger(_load_order_ledger(spark, data_dir))


def recovery_rounds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how each retry round reduces the number of missing orders."""
    return recovery.compute_recovery_progress(_load_order_ledger(spark, data_dir))


def archive_order_blocks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive the raw documents as JSON, in blocks of 500 listing records, and return totals per block."""
    summaries = recovery.parse_order_summaries(read_table(spark, data_dir, "api_pages"))
    folder = create_scratch_folder(spark)
    blocks, _ = extract.archive_blocks(
        materialize(summaries), read_table(spark, data_dir, "order_docs"), folder
    )
    return recovery.compute_block_totals(blocks, OrderArchive(spark, folder).read())
