"""DataFrame-to-DataFrame operators: telemetry, scores, census, privacy, regression, reports, ranking."""
