"""Feature engineering: transaction vectorization and feature vector transformations."""
