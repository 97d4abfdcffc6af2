"""Tests of the tarifstar library."""
