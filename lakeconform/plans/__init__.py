"""Multi-step pipelines that read from and write to a warehouse."""
