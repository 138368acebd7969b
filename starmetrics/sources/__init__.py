"""Sources and sinks: declared schemas, typed reads and warehouse tables."""
