"""Incremental jobs that keep the report, quarantine and counters current as lines arrive."""
