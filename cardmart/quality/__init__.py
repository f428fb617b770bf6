"""Data quality reports on deliveries and existing warehouse data."""
