"""Text corpus preparation for language model training.

Operators take documents as a DataFrame with an integer ``doc_id`` and a ``text`` column. Reporting operators
ignore all other columns. Operators that return documents preserve all other columns and overwrite only their
documented output columns. Null text is treated as empty, and empty input produces empty output.
"""

import sys

from pyspark import cloudpickle

# Pickle helpers by value so that executors do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
