"""The sales star schema: ingestion, aggregation and rollup maintenance."""
