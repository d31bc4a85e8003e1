"""Readers for the typed rating tables and the raw text releases."""
