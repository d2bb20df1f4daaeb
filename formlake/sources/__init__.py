"""Reading landed pages and stored tables, and writing the warehouse."""
