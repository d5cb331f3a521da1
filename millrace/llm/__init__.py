"""Operators that prepare a text corpus for training language models.

Documents are DataFrames with an integer `doc_id` and a `text` column. Extra columns are allowed under
any name, and empty input produces empty output. Texts are never truncated.

Row-wise operators preserve duplicate rows and null ids. Operators that match rows by id first apply
`lookups.deduplicate_by_key`, which drops rows with a null id and keeps one row per id.

Reused intermediate results are checkpointed under `spark.checkpoint.dir`, so they survive
executor loss.
"""

import sys

from pyspark import cloudpickle

# Serialize this code with each task, so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
