"""Catalogue plans: the wide table, the questions, the report and the full run."""
