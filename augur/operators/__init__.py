"""DataFrame operators: DataFrame -> DataFrame functions and fitted state."""
