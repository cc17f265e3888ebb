"""signalframe: keyed sensor time series on Spark SQL and Structured Streaming.

Subpackages: ``functions`` (column expressions), ``sources`` (readers,
decoders, encoders), ``operators`` (DataFrame-to-DataFrame operators),
``streaming`` (streaming sources, sinks and jobs) and ``plans`` (jobs over
stored tables, each taking a session and a tables folder).
"""

__version__ = "0.1.0"
