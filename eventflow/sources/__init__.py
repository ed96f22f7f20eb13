"""Readers for topics, the publisher outbox and versioned event tables."""
