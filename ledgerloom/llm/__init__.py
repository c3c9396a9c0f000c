"""Operators that prepare a text corpus for training language models.

Nothing else in the library depends on this package. Intermediate tables are written to the shared
scratch directory (see ``ledgerloom.scratch``), so every job tolerates executor loss.
"""

import sys

from pyspark import cloudpickle

# Pickle task code by value so the package does not need to be installed on the executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
