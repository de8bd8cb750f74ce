"""Readers and writers. Paths can be any URI supported by the cluster's Hadoop file systems."""
