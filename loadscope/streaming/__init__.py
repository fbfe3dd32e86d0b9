"""Structured Streaming jobs over the snapshot log and the raw samples.

The batch operators are row-wise or keyed, so the same expressions run on a
stream.  Stateless feeds (event lists, alerts) append every qualifying line,
late or repeated; stateful ones (time series, peaks, capture) use a
watermark, drop repeats within it and emit a window once it has closed.
Every sink is checkpointed, so a restarted query neither loses nor repeats
rows.
"""
