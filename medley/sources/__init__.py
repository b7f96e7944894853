"""Data sources and sinks: tables, snapshot folders, text files and the serving store."""
