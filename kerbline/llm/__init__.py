"""Text corpus preparation for language-model training: extraction, filtering, deduplication, scoring and encoding.

Nothing else in the library depends on this package.
"""

import sys

from pyspark import cloudpickle

# Pickle by value so that executors can run this package's kernels without having it installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
