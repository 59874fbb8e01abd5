"""Data quality checks and audits for records the load accepted, rejected or never received."""
