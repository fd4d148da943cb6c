"""Tests for the clickloom library."""
