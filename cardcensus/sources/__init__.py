"""Data sources and sinks: declared schemas, warehouse tables, file formats and databases."""
