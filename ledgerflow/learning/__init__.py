"""Models trained on the feeds, each returned with its score on held-out data."""
