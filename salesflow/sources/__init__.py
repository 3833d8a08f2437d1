"""Where the pipeline's rows come from and where they go."""

from salesflow.sources.tables import read_table

__all__ = ["read_table"]
