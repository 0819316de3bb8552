"""marketlens.streaming."""
