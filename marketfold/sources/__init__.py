"""Readers of raw tables and landed files, and writers of snapshots and results."""

from marketfold.sources.raw import read_table

__all__ = ["read_table"]
