"""Readers and writers for the line formats the jobs consume and produce."""
