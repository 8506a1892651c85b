"""DataFrame -> DataFrame operators of the listing lake."""
