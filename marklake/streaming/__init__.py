"""Incremental maintenance of marks in force and reports while the feed streams in."""
