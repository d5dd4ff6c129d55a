"""fleetlens: vehicle-fleet telemetry analytics on Spark.

Tables and streams of keyed JSON position reports go in; alive-vehicle counts, geographic hotspots,
fleet state, trips, idle periods and lost connections come out. Every job is a DataFrame plan, so
Catalyst and adaptive execution choose the physical strategy.
"""

__all__ = ["__version__"]

__version__ = "0.1.0"
