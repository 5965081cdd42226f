"""Readers and writers: raw and clean trip tables, reports, metrics, CSV exports."""
