"""Readers and writers: raw tables, API responses, CSV exports, staging, the warehouse and databases."""
