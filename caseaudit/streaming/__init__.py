"""Keeping the task summary and the flagship report current over a stream of task rows."""
