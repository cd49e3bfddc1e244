"""Reports on the sales fact table: revenue, rankings, customers, baskets and data quality."""
