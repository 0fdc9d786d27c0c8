"""Sources: warehouse tables, CSV exports held as text, saved JSON responses, SQL and JDBC."""
