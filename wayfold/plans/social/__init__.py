"""Reports on subscriptions, contacts and friend recommendations."""
