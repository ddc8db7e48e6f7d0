"""Job run logging, log ingestion, and runtime and cost analysis."""
