"""Reusable DataFrame operators built from Spark built-ins."""
