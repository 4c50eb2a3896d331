"""Readers and writers: raw text files, typed tables, job outputs and scratch space."""
