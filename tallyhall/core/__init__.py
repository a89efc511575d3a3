"""Domain-independent Spark utilities for sessions, storage, tables, joins and grouping."""
