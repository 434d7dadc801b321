"""DataFrame -> DataFrame operators of the feed warehouse."""
