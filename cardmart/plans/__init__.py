"""The warehouse jobs: cleaning, validation, staging, flat table, star schema and reports."""
