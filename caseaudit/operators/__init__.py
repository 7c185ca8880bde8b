"""Relational building blocks: rules, task summaries, joins and profiles."""
