"""Column functions: parsers, labels and fiscal calendar helpers."""
