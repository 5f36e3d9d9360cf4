"""DataFrame transformations for triples, dictionaries and graphs."""
