"""DataFrame operators of the quote dataflow."""
