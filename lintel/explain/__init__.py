"""Model explainability: feature importances and Shapley contributions."""
