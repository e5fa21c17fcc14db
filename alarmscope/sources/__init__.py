"""Readers for captured tables and landing folders."""
