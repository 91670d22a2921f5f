"""Read-only reports over the marts and the transaction tables."""
