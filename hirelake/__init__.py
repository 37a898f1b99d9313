"""Labour-market analytics on Spark: build skill and salary marts from raw job-board responses."""

__version__ = "0.1.0"
