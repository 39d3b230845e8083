"""DataFrame-to-DataFrame operators: validation, metrics, quality, routing, report lines."""
