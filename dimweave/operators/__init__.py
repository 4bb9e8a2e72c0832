"""DataFrame transformations used to compose the batch and streaming jobs."""
