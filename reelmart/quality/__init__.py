"""Data quality audits for the source feeds and the records dropped by the warehouse build."""
