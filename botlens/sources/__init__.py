"""Readers and writers: raw tables, ID text files, exports and result stores."""
