"""beaconlake: Spark jobs for aircraft position beacons and the receiver network that hears them.

Every operator is a ``DataFrame -> DataFrame`` function built from Spark's own
DataFrame API, so Catalyst prunes columns, pushes filters into the Parquet
scans and plans the joins; I/O lives only in :mod:`beaconlake.sources`.
"""

__all__ = ["operators", "sources", "functions", "plans", "streaming"]
