"""Data quality checks for dropped rows, duplicate keys and metric mismatches hidden by lenient cleaning."""
