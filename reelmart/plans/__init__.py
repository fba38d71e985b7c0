"""Batch jobs that transform the three raw feeds into the star schema."""
