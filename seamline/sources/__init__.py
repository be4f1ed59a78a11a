"""Readers and writers: input tables, pages, the catalog table and CSV snapshots."""
