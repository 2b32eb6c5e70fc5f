"""Generic DataFrame operators. They take column names and contain no business logic."""
