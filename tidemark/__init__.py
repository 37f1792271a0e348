"""tidemark: batch analytics on Spark DataFrames.

Composable functions that take messy tables to trustworthy results:
profiling and cleaning of survey data, distributions and correlations,
feature views and baseline models, a complaints star schema, record
conversion between formats, and multi-table reports over debt-collection
case histories.  Everything is written against the public DataFrame API so
Catalyst plans the work and it scales with the cluster.
"""

__all__ = ["session", "sources", "functions", "operators", "plans", "streaming"]

import sys

from pyspark import cloudpickle

# Functions that run on executors travel with the job, so executors need no copy of this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
