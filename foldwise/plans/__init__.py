"""End-to-end jobs that turn raw data into published models, tables and reports."""
