"""reckon: source-to-target data validation and reconciliation on Spark.

Every operator is a plain function from DataFrames to a lazy DataFrame built
from Spark's own expressions, so checks run distributed, fuse into few jobs,
and their verdicts and evidence can be queried or stored like any table.
"""

from reckon.operators.verdicts import VERDICT_COLUMNS, verdict_schema

__all__ = ["VERDICT_COLUMNS", "verdict_schema"]
