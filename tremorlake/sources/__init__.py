"""Readers and writers: service tables, bronze text landing, silver and gold sinks, fetch."""
