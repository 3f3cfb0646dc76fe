"""Feed tables, the source registry, delimited-line splitting and sinks."""
