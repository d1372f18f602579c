"""Data quality: input validation and analysis of how input changes would affect the marts."""
