"""Data sources and sinks: datasets, lake tables, databases and topics."""
