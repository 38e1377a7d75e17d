"""Match feed ingestion from raw text to typed rows: CSV parsing, cleaning rules and data quality audits."""
