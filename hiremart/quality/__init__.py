"""Data quality checks. Each returns its violations as a lazy DataFrame; an empty result means the check passed."""
