"""sparkfold: Spark jobs for trending-video growth, movie ratings and digit classification."""
