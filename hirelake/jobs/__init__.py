"""End-to-end batch jobs. Each takes its inputs and an output directory for its tables."""
