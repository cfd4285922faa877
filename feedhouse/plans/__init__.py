"""End-to-end jobs: extraction, ingestion, the star-schema refresh and the analysis reports."""
