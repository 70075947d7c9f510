"""Prepare text corpora for LLM training: filtering, deduplication, mixing and packing.

The rest of the library does not depend on this subpackage. `jobs` applies each operator to the
tables in a folder.
"""

import sys

from pyspark import cloudpickle

# Pickle task code by value, so executors need its dependencies installed but not this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
