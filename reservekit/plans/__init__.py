"""Jobs over a book folder: each composes operators into one Spark plan."""
