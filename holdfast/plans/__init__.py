"""End-to-end plans built from the operators: the hold-time load and its
variants, report diagnostics and the archive."""
