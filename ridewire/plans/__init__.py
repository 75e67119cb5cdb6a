"""Runnable jobs: read the stored tables under a folder and run one job."""
