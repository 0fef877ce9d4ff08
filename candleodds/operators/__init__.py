"""DataFrame transformations, from raw payloads to settled trades."""
