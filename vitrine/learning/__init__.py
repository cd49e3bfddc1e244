"""Machine learning models for shop and competitor data, with distributed training on Spark."""
