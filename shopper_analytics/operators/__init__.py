"""Reusable DataFrame operators: filters, joins, aggregates, ranking and sketches."""
