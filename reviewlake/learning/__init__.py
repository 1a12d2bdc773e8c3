"""Models for rating adjustment, sentiment classification, negative review drivers and themes."""
