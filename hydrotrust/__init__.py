"""hydrotrust: a Spark-native engine for measuring integrity in public procurement.

It scores contracts on corruption red flags, finds water-sector contracts by
procurement code and keyword, rolls them up to an area-year panel enriched with
pipe lengths, purchasing-power factors and survey bribery rates, and combines the
results into a weighted integrity index per area and per area-year.

Everything is expressed as DataFrame transformations so that Catalyst plans the
work and Spark partitions it; see ``hydrotrust.plans`` for the runnable jobs.
"""

__version__ = "0.1.0"
