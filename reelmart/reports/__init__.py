"""Reports on the fact table, review sessions, customers and sales."""
