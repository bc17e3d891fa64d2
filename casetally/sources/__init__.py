"""Readers and writers: raw report-export tables, lookups and report sinks."""
