"""Pipelines composed from the operators: the mart, the batch job and the core table queries."""
