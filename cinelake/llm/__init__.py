"""Corpus preparation for LLM training: filtering, deduplication, mixing and tokenization.

Task code is pickled by value, so executors need its Python dependencies installed but not this
package.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
