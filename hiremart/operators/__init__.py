"""General-purpose DataFrame operators, independent of the job postings domain."""
