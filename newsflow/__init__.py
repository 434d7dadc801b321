"""newsflow: a space-news feed warehouse on Spark.

Landed feed items are versioned, ASCII-folded and enriched with keywords,
gazetteer entities and a topic, loaded into a star schema, and reported on.
"""

import sys

from pyspark import cloudpickle

# Ship this package's functions to Python workers by value, so executors run
# its pandas UDFs without the package being installed there.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
