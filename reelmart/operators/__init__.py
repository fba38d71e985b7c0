"""Skew-resistant join, ranking and graph operators."""
