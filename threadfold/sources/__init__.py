"""Readers and writers: typed table loads and snapshot publishing."""
