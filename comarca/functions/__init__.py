"""Column functions for codes, text cells, labels and rates."""
