"""End-to-end jobs that read the tables and compose the operators."""
