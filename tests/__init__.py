"""Tests for eventmill."""
