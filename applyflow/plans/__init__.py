"""Whole jobs: versioned stores, restartable jobs and runs over a data folder."""
