"""Column expressions for text, dates and money. All are independent of the session time zone."""
