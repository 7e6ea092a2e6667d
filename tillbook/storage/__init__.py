"""Access to the shared file system: file moves and scratch space."""
