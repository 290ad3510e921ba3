"""MLlib-based learning: preparation stages, model registry, evaluation, clustering, topics,
pattern mining and the run log."""
