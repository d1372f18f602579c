"""Spark data marts and analytics for geotagged social network events."""
