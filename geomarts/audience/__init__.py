"""Audience size, activity patterns and retention for cities and advertising campaigns."""
