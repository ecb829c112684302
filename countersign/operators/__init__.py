"""DataFrame -> DataFrame operators of the delivery audit."""
