"""Tests of the cartlake library."""
