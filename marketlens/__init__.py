"""marketlens: product and market analytics as composable Spark DataFrame operators.

Sub-packages:

* ``functions``  - Column helpers (rounding, labels, dates, normal tail).
* ``operators``  - generic DataFrame operators: joins, aggregates, exact
  distributed quantiles, windows, de-duplication, profiles and statistical tests.
* ``sources``    - table, CSV and zipped-CSV readers.
* ``sinks``      - idempotent table writes and keyed merges.
* ``streaming``  - restartable streaming aggregations.
* ``plans``      - ready-made reports composed from the operators.
"""

__version__ = "0.1.0"
