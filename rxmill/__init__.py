"""Monthly prescribing data on Spark: from publishers' pages to a warehouse, reports and forecasts.

The layers build on each other in this order:

* ``functions``: column expressions.
* ``sources``: readers and writers for tables, files and databases.
* ``operators``: DataFrame transformations.
* ``jobs`` and ``streaming``: idempotent steps that write output.
* ``plans``: named queries over a directory of tables.
"""

import sys

from pyspark import cloudpickle

__version__ = "0.1.0"

# Pickle the few helpers that run in Python workers by value, so executors do not need this
# package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
