"""Tests for the corpus operators. All texts, people, numbers and credentials in them are synthetic."""
