"""Customer dimension, incremental customer changes and identity resolution."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    explode,
    length,
    lower,
    regexp_replace,
    struct,
    trim,
    when,
)

from vitrine.operators.columns import select_and_rename
from vitrine.operators.components import connected_components
from vitrine.operators.joins import lookup_join
from vitrine.operators.picking import first_per_key, last_per_key
from vitrine.schemas import CUSTOMER
from vitrine.sources import api

# Maps source fields to customer dimension columns, in output order.
DIMENSION_COLUMNS = {
    "id": "id_cliente",
    "nome": "nome_cliente",
    "cpf": "cpf",
    "sexo": "sexo",
    "data_nascimento": "data_nascimento",
    "email": "email",
    "data_criacao": "data_criacao",
    "cep": "cep_cliente",
    "cidade": "cidade_cliente",
    "estado": "estado_cliente",
}


def get_first_addresses(documents: DataFrame) -> DataFrame:
    """Return the earliest delivery address for each tax id, ignoring addresses whose fields are all null."""
    address_fields = documents.select("endereco_entrega.*").columns
    addresses = documents.select("seq", "endereco_entrega.*").dropna(
        how="all", subset=address_fields
    )
    return first_per_key(
        addresses.select("cpf", "seq", "cep", "cidade", "estado"), ["cpf"], "seq"
    ).drop("seq")


def customer_dimension(
    customers: DataFrame, documents: DataFrame, match_null_cpf: bool = False
) -> DataFrame:
    """Deduplicate customer records and enrich each with the first delivery address for its tax id.

    Null tax ids only match if ``match_null_cpf`` is set, since the address would belong to another customer.
    """
    distinct_customers = customers.select(*CUSTOMER.names).distinct()
    enriched = lookup_join(
        distinct_customers,
        get_first_addresses(documents),
        ["cpf"],
        match_nulls=match_null_cpf,
    )
    return select_and_rename(enriched, DIMENSION_COLUMNS)


def _get_latest_records(records: DataFrame, order_by: Column) -> DataFrame:
    records_with_id = records.filter(col("id").isNotNull()).select(
        *CUSTOMER.names, order_by.alias("arrival")
    )
    return last_per_key(records_with_id, ["id"], "arrival").drop("arrival")


def get_current_customers(customers: DataFrame) -> DataFrame:
    """Return the latest record for each customer id in a full listing."""
    return _get_latest_records(customers, col("seq"))


def extract_customer_changes(pages: DataFrame) -> DataFrame:
    """Return the latest record for each customer id in the pages of an incremental extract."""
    records = api.parse_endpoint_records(pages, api.CUSTOMERS_ENDPOINT, CUSTOMER)
    return _get_latest_records(records, struct("page_id", "record_pos"))


def _extract_identifiers(accounts: DataFrame) -> DataFrame:
    """Return each account's usable tax ids and emails. Only emails contain an @, so the two cannot collide."""
    digits = regexp_replace("cpf", "[^0-9]", "")
    cpf = when((length(digits) == 11) & ~digits.rlike(r"(.)\1{10}"), digits)
    email = when(col("email").contains("@"), lower(trim("email")))
    return accounts.select(
        "id", explode(array(cpf, email)).alias("identifier")
    ).dropna()


def resolve_identity_groups(customers: DataFrame) -> DataFrame:
    """Group accounts that are linked, directly or transitively, by a shared tax id or email."""
    accounts = customers.filter(col("id").isNotNull())
    identifiers = _extract_identifiers(accounts)
    # Linking each account to the minimum id per identifier connects them all with a linear number of edges.
    id_ranges = identifiers.groupBy("identifier").agg(
        F.min("id").alias("least"), F.max("id").alias("greatest")
    )
    shared = id_ranges.filter(col("least") < col("greatest"))
    components = connected_components(
        lookup_join(identifiers, shared, ["identifier"], "inner").select("id", "least")
    )

    group_sizes = components.groupBy(col("root").alias("group_id")).agg(
        (count("*") + 1).alias("group_size")
    )
    nodes = accounts.select(col("id").alias("node")).distinct()
    account_groups = nodes.join(components, "node", "left").select(
        col("node").alias("id_cliente"), coalesce("root", "node").alias("group_id")
    )
    return lookup_join(account_groups, group_sizes, ["group_id"]).fillna(
        {"group_size": 1}
    )
