"""Readers and writers: landed feeds, versioned warehouse tables, result files."""
