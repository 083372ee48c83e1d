"""Data quality reports for delivery validation and consistency between stored tables."""
