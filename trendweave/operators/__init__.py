"""DataFrame operators of the demand-trends engine, grouped by route."""
