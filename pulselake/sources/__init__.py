"""Readers that convert landed data into typed rows: API pages, decoded records, lab feeds and reports."""
