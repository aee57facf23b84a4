"""DataFrame-to-DataFrame operators: star loaders, reports, checks, audits, sketches, models."""
