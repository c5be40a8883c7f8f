"""DataFrame transformations that the jobs are built from."""
