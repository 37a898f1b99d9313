"""Marts and reports over refined postings."""
