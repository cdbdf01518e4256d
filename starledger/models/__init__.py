"""Models trained on the stored reviews."""
