"""Model and recommendation metrics, computed on held-out ratings or read from the run log."""
