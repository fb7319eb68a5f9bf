"""DataFrame transformations. Dates, portfolios and trials are modeled as key columns rather than loops."""
