"""Reusable DataFrame operators: keys, sampling, constraints, joins and layouts."""
