"""Near-duplicate embedding detection by iterative refinement of a nearest-neighbour graph."""
