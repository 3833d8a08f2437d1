"""The pipeline's relations as DataFrame plans: staging, core, reports,
quality checks, audits and analytics over the core tables."""
