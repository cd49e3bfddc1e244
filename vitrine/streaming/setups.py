"""Registry of streaming jobs by name, with their raw input tables and output locations."""

from collections.abc import Callable
from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import DataFrame

from vitrine.scratch import materialize
from vitrine.shop import catalogue
from vitrine.sources.raw import RawSource
from vitrine.sources.warehouse import Warehouse
from vitrine.streaming import audit, market, orders, sales
from vitrine.streaming.base import StreamJob
from vitrine.streaming.inbox import Inbox


@dataclass
class StreamPlaces:
    """A streaming job's output ``folder``, audit log warehouse, and source for static tables."""

    folder: str
    warehouse: Warehouse
    source: RawSource

    @cached_property
    def categories(self) -> DataFrame:
        """Product-to-category lookup table, materialized once to avoid recomputing it for every batch."""
        sellable_products = catalogue.get_sellable_products(
            self.source.read("shop_products")
        )
        return materialize(
            catalogue.deduplicate_by_product_id(sellable_products, "categoria")
        )


@dataclass(frozen=True)
class StreamSetup:
    """A streaming job definition. The ``make`` factory takes a ``StreamPlaces`` and one stream per input table."""

    tables: tuple[str, ...]
    make: Callable[..., StreamJob]

    def on_inboxes(self, inbox_folder: str, ctx: StreamPlaces) -> StreamJob:
        inboxes = [
            Inbox(ctx.warehouse.spark, inbox_folder, table) for table in self.tables
        ]
        return self.make(ctx, *[inbox.stream() for inbox in inboxes])


AUDIT_LOG = StreamSetup(
    ("order_facts",), lambda ctx, inserts: audit.InsertAuditJob(inserts, ctx.warehouse)
)
MONTHLY_REVENUE = StreamSetup(
    ("order_facts",),
    lambda ctx, inserts: sales.monthly_revenue_job(inserts, ctx.folder),
)
DAILY_SALES = StreamSetup(
    ("order_facts",), lambda ctx, inserts: sales.DailySalesJob(inserts, ctx.folder)
)
CATEGORY_LEADERS = StreamSetup(
    ("order_facts",),
    lambda ctx, inserts: sales.CategoryLeadersJob(inserts, ctx.categories, ctx.folder),
)
NEW_ORDER_FACTS = StreamSetup(
    ("order_docs",),
    lambda ctx, documents: orders.NewOrderFactsJob(
        documents, ctx.folder, ctx.warehouse
    ),
)
ORDER_STATE = StreamSetup(
    ("order_docs",),
    lambda ctx, documents: orders.order_state_job(documents, ctx.folder),
)
PENDING_ORDERS = StreamSetup(
    ("api_pages", "order_docs"),
    lambda ctx, pages, documents: orders.pending_orders_job(
        pages, documents, ctx.folder
    ),
)
MARKETPLACE_ORDERS = StreamSetup(
    ("marketplace_lines",),
    lambda ctx, lines: market.marketplace_orders_job(lines, ctx.folder),
)
LISTING_PRICES = StreamSetup(
    ("competitor_files",),
    lambda ctx, exports: market.listing_prices_job(exports, ctx.folder),
)

STREAMS = {
    "audit-log": AUDIT_LOG,
    "monthly-revenue": MONTHLY_REVENUE,
    "daily-sales": DAILY_SALES,
    "category-leaders": CATEGORY_LEADERS,
    "new-order-facts": NEW_ORDER_FACTS,
    "order-state": ORDER_STATE,
    "pending-orders": PENDING_ORDERS,
    "marketplace-orders": MARKETPLACE_ORDERS,
    "listing-prices": LISTING_PRICES,
}
