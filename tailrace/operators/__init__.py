"""DataFrame-to-DataFrame transformations. Nothing here reads or writes a stored table."""
