"""sparkrecon: data reconciliation and data-quality checks as lazy Spark DataFrames.

Load source and target datasets from files or JDBC, compare their counts, keys, rows,
cells and schemas, check for repeated keys, missing values, bad patterns, out-of-range
and disallowed values, and get both a pass/fail summary and the offending records.
The load steps such checks guard (flattening, standardizing, audit stamps, raw,
bronze and silver layers) are here too.

The most used entry points::

    from sparkrecon import compare, quality, reshape, Labels
"""

from sparkrecon.operators import compare, quality, reshape
from sparkrecon.operators.results import CheckResult, Labels

__version__ = "0.1.0"

__all__ = ["CheckResult", "Labels", "compare", "quality", "reshape", "__version__"]
