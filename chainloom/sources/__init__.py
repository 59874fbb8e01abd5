"""Data sources and sinks: input directories, topics, nodes and warehouse tables."""
