"""Readers that load tables, posting files and the event log into typed DataFrames."""
