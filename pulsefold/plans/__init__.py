"""DataFrame-to-DataFrame transformations. Jobs handle reading and writing."""
