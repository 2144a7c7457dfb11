"""DataFrame-to-DataFrame steps: lookups, enrichment, reports and analyses."""
