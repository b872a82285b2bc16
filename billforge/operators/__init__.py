"""DataFrame-to-DataFrame billing operators."""
