"""Operations that turn raw text and embeddings into training data.

Task code of this package travels with the job, so executors need only the
public libraries it imports.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
