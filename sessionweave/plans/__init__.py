"""Jobs composed from sources and operators: reports, the daily run and the summary table."""
