"""DataFrame-to-DataFrame transformations. None of them publishes output."""
