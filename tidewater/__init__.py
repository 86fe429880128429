"""tidewater: Spark-native jobs for sensor readings and text lines.

The package is a set of ``DataFrame -> DataFrame`` operators that compose with
``DataFrame.transform`` and a set of jobs built from them:

* ``functions``  column expressions (Java-compatible split, trim, length, double text, UTF-8 repair)
* ``sources``    table, text, literal, topic, socket and plug-in sources
* ``operators``  parsing, tokenising, per-key running aggregates, routing, sketches, user callables
* ``sinks``      text and table writers, labelled outputs
* ``plans``      the batch jobs, each a function of ``(spark, tables_dir)``
* ``streaming``  Structured Streaming forms of the jobs, with keyed state and exactly-once sinks
"""

__all__ = ["functions", "sources", "operators", "sinks", "plans", "streaming"]

import sys as _sys

from pyspark import cloudpickle as _cloudpickle

# Python functions the jobs hand to executors (pandas UDFs, mapInPandas bodies, plug-in
# sources) are pickled by value, so executors run them without this package installed.
_cloudpickle.register_pickle_by_value(_sys.modules[__name__])
