"""Models trained on the feeds: purchase propensity, recommendations and click fraud detection."""
