"""Sources and sinks: reading book tables, landing, loading and publishing."""
