"""DataFrame-to-DataFrame operators of the viewing engine."""
