"""Tests for visionframe."""
