"""Parse captured marketplace responses into listings, reviews and fetch checkpoints."""
