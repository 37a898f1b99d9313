"""Models trained on postings: salary imputation, role classification and skill clustering."""
