"""Tests for the vitrine library."""
