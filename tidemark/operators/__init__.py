"""Generic DataFrame operators with no storm-specific logic. Callers supply the column names and rules."""
