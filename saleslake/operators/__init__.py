"""DataFrame -> DataFrame building blocks of the sales lake."""
