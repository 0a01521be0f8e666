"""cadence: how often public transport runs, computed with Spark over many GTFS feeds at once.

Jobs live in :mod:`cadence.plans.jobs`; the operators they compose in :mod:`cadence.operators`.
"""

__version__ = "0.1.0"
