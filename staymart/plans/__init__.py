"""The warehouse jobs: quality checks, cleaning, enrichment, the star schema and its reports."""
