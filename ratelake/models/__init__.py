"""Models trained on lake data. Features use window functions, and training is distributed."""
