"""Reading timetable tables and landing them as typed, validated tables."""

from cadence.sources.tables import RAW_SCHEMAS, TIMETABLE_TABLES, FeedTables, feed_tables

__all__ = ["RAW_SCHEMAS", "TIMETABLE_TABLES", "FeedTables", "feed_tables"]
