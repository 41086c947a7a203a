"""Analytical reports on job postings. Each function transforms DataFrames into a DataFrame and writes no tables."""
