"""Models trained on the catalog: predictions, recommendations, segments and embeddings."""
