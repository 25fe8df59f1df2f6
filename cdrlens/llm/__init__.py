"""Operators that prepare large text corpora: filtering, deduplication, archives, tokens and scans."""
