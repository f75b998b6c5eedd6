"""Streaming jobs that update tables incrementally as files arrive in an inbox directory.

Each call processes all files added since the previous call and then returns. There is no cutoff for late data, so no
watermarks are used. Progress is checkpointed in the warehouse, and a restart neither loses nor duplicates rows.
"""
