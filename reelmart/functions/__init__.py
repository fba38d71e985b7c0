"""Column expressions that implement the business rules for text, XML, dates and money."""
