"""DataFrame-to-DataFrame steps: cleaning, daily aggregates, KPIs, reports and quality checks."""
