"""Statistical models and predictions built on the marts."""
