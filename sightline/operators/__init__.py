"""DataFrame operators: features, scoring, enforcement state, joins, rollups and reports."""
