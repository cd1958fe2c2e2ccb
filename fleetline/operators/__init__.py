"""DataFrame-to-DataFrame operators: staging models, lookups,
de-duplication, ranking, filters and reports."""
