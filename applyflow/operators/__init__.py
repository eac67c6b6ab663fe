"""DataFrame operators over the job-application tables."""
