"""Models trained on the member tables."""
