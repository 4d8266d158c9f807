"""Finding and masking personal data by weak supervision, with built-in functions only on the executors."""
