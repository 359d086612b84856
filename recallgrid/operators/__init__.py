"""DataFrame operators of the recall analytics."""
