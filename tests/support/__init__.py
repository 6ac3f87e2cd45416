"""Shared test data builders and assertion helpers. All generated files and rows are synthetic."""
