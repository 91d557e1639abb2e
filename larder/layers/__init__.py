"""Lakehouse layers: cleaning rules, the bronze, silver and gold tables, and pipeline orchestration."""
