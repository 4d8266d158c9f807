"""Text quality scoring with an interpretable additive model in which each term is a lookup table."""
