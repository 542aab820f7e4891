"""Analytics on the fact tables, from per-record metrics to population estimates."""
