"""DataFrame operators: per-ride and per-route windows, aggregations, joins and selections."""
