"""Alert jobs. They append rendered messages to outbox tables but do not send them."""
