"""Writers for stored tables, database tables and file exports."""
