"""Record-by-record reference implementations in plain Python that share no code with the jobs."""
