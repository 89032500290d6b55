"""Rule-based price estimates and list price history."""
