"""Text corpus preprocessing for language model training.

The operators take DataFrames. Documents have an integer ``doc_id`` and ``text``; web pages have
``page_id``, ``url`` and ``html``. Other columns may have any name and are either ignored or passed
through. A column added by an operator overwrites any existing column with the same name.

Nothing else in the library depends on this package.
"""

import sys

from pyspark import cloudpickle

# Pickle task functions by value so executors do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
