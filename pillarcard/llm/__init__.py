"""Text corpus preparation for language model training: filtering, deduplication, scanning and packing.

Every operator takes a DataFrame with `doc_id` and `text` columns. Unless its docstring says otherwise, null text is
treated as empty, null ids are passed through, duplicate rows are treated as separate documents, other columns are
ignored regardless of their names, and empty input produces empty output.

Executor-side Python code is pickled by value with each task, so executors only need the third-party packages installed.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
