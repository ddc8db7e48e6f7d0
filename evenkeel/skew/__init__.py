"""Detect hot join keys and estimate their impact on a job."""
