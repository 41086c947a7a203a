"""Transformations and build orchestration for the layers of the job-posting warehouse."""
