"""gridworks: Spark jobs for grid-frequency, spot-price and EV-fleet data.

Subpackages:
    sources    readers and writers for raw exports, archives and stored tables
    functions  column expressions (parsing, units, calendar, geometry, battery maths)
    operators  reusable DataFrame operators (dedupe, runs, axes, autocorrelation, ledger, spatial)
    plans      the jobs, one function per query, taking (spark, data folder)
    streaming  Structured Streaming versions of the ingest and telemetry jobs
    llm        operators that prepare texts, pages and embeddings for model training
"""

import sys as _sys

try:
    from pyspark import cloudpickle as _cloudpickle

    # Ship this package's code with every Python task, so executors need no
    # installed copy of it.
    _cloudpickle.register_pickle_by_value(_sys.modules[__name__])
except (ImportError, AttributeError, ValueError):
    pass
