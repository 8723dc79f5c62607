"""DataFrame-level building blocks (``DataFrame -> DataFrame``)."""
