"""Text corpus preprocessing for language model training.

Every operator takes a DataFrame with an integer ``doc_id`` and a string ``text``, and reads only the columns it
names, so other columns may have any name. Null text is treated as empty, and empty input produces empty output.
Operators that evaluate each text independently return one row per input row. Operators that compare documents
identify them by ``doc_id``, as described in ``corpus.deduplicate_by_id``.
"""

import sys

from pyspark import cloudpickle

# Pickle task code by value, so executors need numpy and pyarrow but do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
