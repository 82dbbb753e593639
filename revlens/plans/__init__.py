"""End-to-end jobs composed from the operators, with entry points taking paths."""
