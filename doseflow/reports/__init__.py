"""Dashboard reports and ad hoc SQL queries on the warehouse."""
