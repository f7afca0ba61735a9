"""genomeframe: a Spark warehouse for bacterial genome collection metadata.

It joins the per-sample source tables of a collection release into one wide
table, curates it, reports row counts per taxon, exports CSV and gzip CSV,
and keeps a checksummed registry of genome files, all as DataFrame jobs.
"""

__version__ = "0.1.0"

import sys

from pyspark import cloudpickle

# Functions and classes of this package that run inside tasks (file fetches,
# checksums, the SQLite reader) travel with the task by value, so executors
# need no installed copy of the package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
