"""First-party shop data: order documents, customers, the catalogue and the sales fact table."""
