"""Readers and writers: feed JSON, staged tab-separated text, the country file and warehouse tables."""
