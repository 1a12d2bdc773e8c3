"""Sentiment labelling with a lexicon, a batch classifier or a hosted language model."""
