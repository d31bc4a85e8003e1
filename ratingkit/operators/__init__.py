"""DataFrame operators over ratings, the catalogue and the feed."""
