"""Tree aggregation for mergeable sketches.

A global aggregate sends one partial result per input partition to a single
final task. That is harmless for counts and sums, but a sketch can be
hundreds of kilobytes, and a 100 TB table has hundreds of thousands of
partitions. Sketches are therefore built per group of input partitions
first (grouped by partition number, so each input partition still yields
one partial sketch) and only the group sketches, at most TREE_FANOUT of
them, meet in the final task.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Number of intermediate sketches merged in the final task.
TREE_FANOUT = 256


def tree_group() -> Column:
    """The intermediate group of a row: its input partition, folded onto TREE_FANOUT groups."""
    return F.pmod(F.spark_partition_id(), F.lit(TREE_FANOUT)).alias("_tree")
