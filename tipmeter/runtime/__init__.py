"""Access to the cluster: the session, its file systems, scratch space and concurrent jobs."""
