"""salesflow: a Spark pipeline for daily store and sales feeds.

Raw CSV batches land in append-only raw tables with lineage, are parsed and
flagged in staging, folded into deduplicated core tables by incremental
upserts, checked for quality and summarised in reports. Every step is a
DataFrame transformation, so Catalyst plans the work and it scales with the
cluster.
"""

__version__ = "0.1.0"
