"""Machine learning on postings: predictive models, clustering and suggestions for manually maintained tables."""
