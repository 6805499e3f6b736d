"""Structured Streaming jobs over landing folders.

Files landed by the crawler or the archive downloader arrive in a landing
folder; each job reads it with a file stream source, keeps its progress in a
checkpoint location, and writes every micro-batch to its own `batch_id=<n>`
folder, overwriting it on replay. A restart therefore resumes where the
checkpoint stopped and a replayed batch replaces its own output instead of
adding to it. Results are read back as ordinary tables.
"""
