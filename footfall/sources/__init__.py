"""Inputs: the feed tables, text files, written reports and the synthetic generator."""
