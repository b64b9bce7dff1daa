"""DataFrame-to-DataFrame steps the reports and jobs are composed of."""
