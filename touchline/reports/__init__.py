"""Dashboard metrics, league and team analyses, and data quality audits of the stored matches."""
