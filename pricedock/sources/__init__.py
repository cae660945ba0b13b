"""Input sources: landing tables, folders of files and the remote document store."""
