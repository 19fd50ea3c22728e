"""Reusable DataFrame operators for any flat table with a binary (0/1) label."""
