"""Reusable DataFrame operators the reports and jobs are composed from."""
