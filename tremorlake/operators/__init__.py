"""DataFrame-to-DataFrame building blocks of the loads and questions."""
