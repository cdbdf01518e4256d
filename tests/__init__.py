"""Tests for the starledger library."""
