"""Operators that prepare text for training language models: sharding, filtering, tokenising,
de-duplication, scoring and packing. Each module holds one operator and the query that applies it to
the whole ``documents`` table."""
