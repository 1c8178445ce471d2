"""Data sources and sinks: delivered files, databases and warehouse tables."""
