"""Data quality audits for dump files and stored logs."""
