"""DataFrame -> DataFrame jobs: activity reports, cohorts, model inputs, LTV, forecasts, search."""
