"""DataFrame operators and fitted transforms. They take DataFrames as input and do not depend on source paths."""
