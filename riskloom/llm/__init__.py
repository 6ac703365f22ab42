"""Operators that turn web text into language model training data. The rest of the library does not depend on them."""
