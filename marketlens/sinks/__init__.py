"""marketlens.sinks."""
