"""Feed specifications, the model graph, the end-to-end refresh and job entry points."""
