"""Readers and writers: landed tables, CSV landing folders, the event topic, reports."""
