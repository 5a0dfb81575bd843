"""Operators that prepare text for language-model training, and the queries over them."""
