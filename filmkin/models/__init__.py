"""Models that are trained on ratings and saved for later inference."""
