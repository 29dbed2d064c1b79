"""Readers and writers: raw tables, text, CSV and SequenceFile."""
