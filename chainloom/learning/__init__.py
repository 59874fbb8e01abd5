"""Machine learning models trained on and applied to the staged transactions."""
