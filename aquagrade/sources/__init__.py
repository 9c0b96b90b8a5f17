"""Readers and writers: input tables, delivered CSV files, stored results and saved models."""
