"""Machine learning models on the star schema. Training is distributed and uses all rows."""
