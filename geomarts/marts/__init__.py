"""Transformations for four tables: geocoded events and the user, region and suggestion marts."""
