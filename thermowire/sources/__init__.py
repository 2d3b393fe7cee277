"""Readers and writers: the topic, the stored reading table, and sinks."""
