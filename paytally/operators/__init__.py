"""Reusable DataFrame operators: change-log reduction, validation, matching."""
