"""Multi-step pipelines that read samples and write their results to storage."""
