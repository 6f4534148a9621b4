"""DataFrame → DataFrame operators of the listing warehouse."""
