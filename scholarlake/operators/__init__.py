"""DataFrame-to-DataFrame operators of every layer."""
