"""DataFrame operators: cleaning, ranking, fuzzy joins, ids and graph algorithms."""
