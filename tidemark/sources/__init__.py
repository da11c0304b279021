"""Data sources and sinks: input tables, CSV folders, the snapshot store and published results."""
