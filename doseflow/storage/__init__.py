"""Storage for published job output and the cluster's shared scratch space."""
