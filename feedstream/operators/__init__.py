"""Relational operators over statuses and messages: selection, projection, dedupe, state, audits."""
