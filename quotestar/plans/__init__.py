"""Models and jobs: staging views, history, dimensions, the fact, ingestion and holiday loads."""
