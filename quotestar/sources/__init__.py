"""Scans and sinks: landed tables, listing payloads, CSV exports, holiday pages and the lake."""
