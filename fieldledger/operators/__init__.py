"""DataFrame -> DataFrame operators: filters, lookups, joins, aggregates, reshaping."""
