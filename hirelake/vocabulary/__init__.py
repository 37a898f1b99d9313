"""Maintain the skill taxonomy: audit its aliases and discover missing spellings."""
