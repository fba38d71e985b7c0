"""Machine learning models for sentiment, customers, products and topics."""
