"""Structured Streaming jobs: landing, leaderboards, interception, features."""
