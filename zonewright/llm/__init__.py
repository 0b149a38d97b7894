"""Text corpus preparation for language model training.

Nothing else in the library imports this subpackage. ``README.md`` in this folder describes its operators.
"""

import sys

from pyspark import cloudpickle

# Pickle this package's code by value so it does not need to be installed on executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
