"""Jobs that build warehouse layers, and the pipelines that orchestrate them."""
