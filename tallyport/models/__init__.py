"""Statistical models of the feeds: baselines, alert bands, weights and classifiers."""
