"""Queries: one function per query taking (spark, tables_dir), with reference SQL where it can state the result."""
