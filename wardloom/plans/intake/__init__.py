"""Front desk intake requests, each of which updates multiple tables atomically."""
