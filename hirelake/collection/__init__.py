"""Parse stored job-board responses (search lists, JSON details, HTML pages) into raw postings."""
