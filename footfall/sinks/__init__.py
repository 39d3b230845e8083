"""Outputs: the routed text report and Parquet tables."""
