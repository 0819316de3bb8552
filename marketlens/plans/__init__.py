"""marketlens.plans."""
