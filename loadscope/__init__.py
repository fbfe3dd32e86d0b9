"""loadscope: explain database load spikes from activity snapshots with Spark.

Every few seconds a collector samples a PostgreSQL host's load average and its
non-idle sessions and lands them as one snapshot: an envelope with the load
figures and a nested, ordered array of sessions.  This package turns raw
samples into snapshots, reads and writes the snapshot log, and answers the
questions asked during an incident: when did load peak, which applications
were running, what were they waiting on and which queries ran long.

All operators are ``DataFrame -> DataFrame`` functions built from Spark's own
functions, so the same code runs on a laptop and on a cluster, in batch or in
Structured Streaming.
"""

__version__ = "0.1.0"
