"""Structured Streaming versions of the line jobs.

Every stream reads a line table with the file source, keeps its progress in a
checkpoint folder under its state folder and writes to stored tables, so a
restart continues without loss or duplicates.
"""
