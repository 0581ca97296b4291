"""Hotel revenue analytics on Spark: occupancy, ADR, RevPAR, cancellations, leakage and more.

Reports are pure functions of a conformed star schema (``innsight.sources.model``) that
return lazy DataFrames; ``innsight.jobs`` wraps each one as a job over a data folder.
"""

__version__ = "0.1.0"
