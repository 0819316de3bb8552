"""Column-level helpers; see :mod:`marketlens.functions.scalars`."""
