"""Larder: a bronze, silver and gold lakehouse for a crowdsourced food catalogue, built on plain PySpark."""

__version__ = "0.1.0"
