"""Star schema table definitions, loading, queries and maintenance."""
