"""DataFrame operators over samples and snapshots.

Each operator takes DataFrames and parameters and returns a DataFrame; none
collects to the driver or reads the wall clock.
"""
