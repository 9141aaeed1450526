"""Readers for the input tables and raw text files, and table sinks."""
