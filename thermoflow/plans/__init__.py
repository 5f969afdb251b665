"""End-to-end jobs: the current-value feed, the alert feed and the notification outbox."""
