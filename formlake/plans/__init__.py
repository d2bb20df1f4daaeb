"""Report plans and whole jobs built from the operators."""
