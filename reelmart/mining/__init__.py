"""Market basket analysis and account linking."""
