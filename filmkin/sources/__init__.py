"""Utilities for reading tables and delivered text files, and for publishing results safely."""
