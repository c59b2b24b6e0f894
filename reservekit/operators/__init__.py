"""DataFrame operators of the reserving engine, one module per family."""
