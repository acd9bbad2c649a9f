"""Readers and writers: stored tables, price files, run folders and watch lists."""
