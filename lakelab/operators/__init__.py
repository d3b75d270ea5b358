"""Reusable DataFrame operators: grouping, ranking, joins, tests, regression, smoothing and ML."""
