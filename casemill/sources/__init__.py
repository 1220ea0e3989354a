"""Sources and sinks: CSV, workbooks, JSON feeds, databases, catalog tables and the layered store."""
