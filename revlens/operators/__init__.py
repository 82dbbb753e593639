"""DataFrame operators: filters, ratings, joins, top-k, key phrases, sketches and models."""
