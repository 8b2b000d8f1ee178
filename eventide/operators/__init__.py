"""DataFrame -> DataFrame building blocks of the statistics service."""
