"""Data quality: profiling, validation of incoming data and parity checks between versions."""
