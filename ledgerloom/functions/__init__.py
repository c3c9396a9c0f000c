"""Column expressions for money, calendar dates and manually entered text."""
