"""DataFrame transforms: cleaning, delivery selection, layouts and reports."""
