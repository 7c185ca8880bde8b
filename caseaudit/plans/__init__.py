"""Backlog reports, data-quality audits and the report batch."""
