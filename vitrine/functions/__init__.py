"""Column expressions: text, URIs, SKUs, money, dates, JSON and CSV."""
