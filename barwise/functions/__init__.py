"""Column helpers, size-checked broadcasting and the moment-matrix solver."""
