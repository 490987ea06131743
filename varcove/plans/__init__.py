"""End-to-end jobs: cohort table maintenance, ingest, staged loads, exports."""
