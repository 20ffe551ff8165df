"""DataFrame operators: holdout validation, ordered running sums, metrics,
threshold searches, feature building, principal components and models."""
