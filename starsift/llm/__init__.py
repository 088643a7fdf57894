"""Operators that prepare a text corpus for training language models.

Operators take DataFrames of documents (`doc_id`, `text` and, where stated, `lang` or `source`); `jobs` applies
each one to a data folder. A *word* is a sequence of characters delimited by ASCII whitespace. Nothing else in
the library depends on this package.

Task code is pickled by value, so executors need its third-party dependencies but not starsift itself.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
