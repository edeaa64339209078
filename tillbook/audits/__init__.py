"""Data quality reports for files, ledgers and shifts."""
