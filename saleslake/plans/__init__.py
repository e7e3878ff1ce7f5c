"""Jobs that compose the operators and write the lake."""
