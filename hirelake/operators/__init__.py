"""DataFrame transformations for job postings, and their skew-safe building blocks."""
