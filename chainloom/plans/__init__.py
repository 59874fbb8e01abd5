"""Batch jobs that build and maintain the raw table, the staged table and the SQL models."""
