"""Readers and writers for topics, files and relational databases."""
