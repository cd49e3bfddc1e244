"""Queries on customer behavior."""

from pyspark.sql import DataFrame, SparkSession

from vitrine.analytics.customers import buying_profiles, cohort_retention
from vitrine.learning.cancellations import score_cancellation_risk
from vitrine.learning.recommendations import recommend
from vitrine.learning.segments import segment_customers
from vitrine.sources.raw import read_table


def customer_cohorts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return customer retention by cohort, defined by the month of the first order."""
    return cohort_retention(read_table(spark, data_dir, "order_facts"))


def customer_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster customers into five segments by recency, frequency and monetary value (RFM)."""
    return segment_customers(
        buying_profiles(read_table(spark, data_dir, "order_facts"))
    )


def product_recommendations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recommend five products each customer has not bought, based on what buyers of the same products bought."""
    return recommend(read_table(spark, data_dir, "order_facts"))


def order_cancellation_risk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the cancellation probability of each order from the last twelve months."""
    return score_cancellation_risk(read_table(spark, data_dir, "order_docs"))
