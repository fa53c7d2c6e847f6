"""DataFrame transformations. They do not write tables or depend on storage paths."""
