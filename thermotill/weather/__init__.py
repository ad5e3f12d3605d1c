"""Daily weather: API extraction, response parsing, and gap detection and filling."""
