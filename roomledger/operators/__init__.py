"""DataFrame-to-DataFrame jobs: reports, joins, validation."""
