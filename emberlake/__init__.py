"""emberlake: a Spark-native lake for daily environmental sensor telemetry.

Raw bulk-API envelopes land in Bronze, are refined into typed, day-partitioned
Silver, are checked per network-day against declarative quality rules, and the
days that pass are published as two Gold marts (zone risk and sensor health).

Every step is a ``DataFrame -> DataFrame`` operator that handles one day or a
long backfill in the same plan; only the modules in ``sources``, ``plans`` and
``streaming`` read or write storage.
"""

__version__ = "0.1.0"
