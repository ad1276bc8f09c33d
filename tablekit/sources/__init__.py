"""Sources: declared schemas and readers for landed tables and seed files."""
