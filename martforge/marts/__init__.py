"""Storage-independent business rules for the sales, tax and compliment marts."""
