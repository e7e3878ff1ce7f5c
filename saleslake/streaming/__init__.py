"""Structured Streaming jobs: Bronze ingest of arriving order-line files,
a continuously maintained country mart, and monthly sales that close each
month after a lateness allowance."""
