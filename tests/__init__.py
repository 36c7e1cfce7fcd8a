"""Tests for the flowlens package."""
