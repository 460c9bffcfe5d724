"""Training data preparation for language models: filtering, deduplication, scoring, mixing and audits.

The rest of the library does not depend on this package.
"""

import sys

from pyspark import cloudpickle

# Pickle task code by value, so executors need numpy, pyarrow, xxhash and tiktoken but not this library.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
