"""Prepare text for training language models: filter, deduplicate, decontaminate, mix and shard.

Document operators expect ``doc_id`` and ``text`` columns. Operators that evaluate each text
independently are column expressions and accept any string column. The rest of the library does not
depend on this package.
"""

import sys

from pyspark import cloudpickle

# Serialize this package's code with task closures so it need not be installed on executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
