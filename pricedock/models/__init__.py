"""Models trained on the loaded prices and evaluated on held-out securities."""
