"""Reports and control jobs composed from the operators."""
