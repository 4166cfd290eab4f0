"""Readers for input tables, landed JSON pages and paginated HTTP APIs."""
