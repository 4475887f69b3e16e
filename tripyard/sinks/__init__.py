"""Writers for trip datasets and catalog tables."""
