"""Tests for the corpus operators. All inline texts, including toxic and malformed ones, are synthetic test data."""
