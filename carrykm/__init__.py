"""carrykm: incremental weighted k-means over count-based windows, on Spark.

Text lines or structured weighted records are parsed into numbered points, cut
into count-based windows, and each window (plus the previous window's weighted
centres) is reduced to at most k weighted centres. The carried centres are the
only state, so a long history fits in a small summary.

Layout:

* ``sources``   readers for the point feeds, catalogue and saved state
* ``functions`` column expressions (tokenizing, vector distances)
* ``operators`` DataFrame operators (numbering, windows, summaries, reports)
* ``plans``     end-to-end jobs that take ``(spark, tables_dir)``
* ``streaming`` Structured Streaming versions of the ingest and chain jobs
* ``sinks``     writers for point tables, summaries and reports
"""

import sys

from pyspark import cloudpickle

__all__ = ["__version__"]

__version__ = "0.1.0"

# Grouped Pandas UDFs in this package are shipped to Python workers by value,
# so executors need no installed copy of the package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
