"""Scheduled workflows: extract, load, transform, the daily pipeline and table maintenance."""
