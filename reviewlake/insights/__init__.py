"""Business analyses over the valid reviews from ``warehouse.models.filter_valid_reviews``."""
